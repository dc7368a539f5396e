"""Tests for license detection. All files and copyright holders are fictional."""

import math
import textwrap
from collections import Counter

import pytest

from snapsync.llm.license_templates import PROPRIETARY, TEMPLATES
from snapsync.llm.licenses import UNRECOGNISED, scan_licenses
from snapsync.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted

LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def scan(spark, files, **options):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    files_df = create_local_df(spark, rows, "doc_id int, path string, text string")
    return scan_licenses(with_conflicting_columns(files_df.coalesce(2)), **options)


def test_files_use_own_license_or_inherit_from_nearest_directory(spark, assert_native):
    copyright_notice = "Copyright (c) 2019 Zyx Quorble Ltd.\nAll rights reserved.\n\n"
    cases = [
        ("a/LICENSE", copyright_notice + LONGEST_TEMPLATES["MIT"], "MIT", "own", None),
        ("a/src/deep/main.py", "print()", "MIT", "inherited", "a/LICENSE"),
        ("./a//README", None, "MIT", "inherited", "a/LICENSE"),
        ("a/license.py", "", "MIT", "inherited", "a/LICENSE"),
        (
            "a/lib/COPYING.txt",
            copyright_notice + LONGEST_TEMPLATES["BSD-3-Clause"],
            "BSD-3-Clause",
            "own",
            None,
        ),
        ("a/lib/x/y.c", "int y;", "BSD-3-Clause", "inherited", "a/lib/COPYING.txt"),
        ("a/lib/x/y.c", "int y;", "BSD-3-Clause", "inherited", "a/lib/COPYING.txt"),
        (
            "a/lib/z.c",
            f"/*\n{textwrap.indent(LONGEST_TEMPLATES['BSD-2-Clause'], ' * ')} */\nint z;",
            "BSD-2-Clause",
            "own",
            None,
        ),
        (
            "a/lib/z.py",
            textwrap.indent(LONGEST_TEMPLATES["GPL-2.0"], "# ") + "import os",
            "GPL-2.0",
            "own",
            None,
        ),
        ("a/library/w.c", "int w;", "MIT", "inherited", "a/LICENSE"),
        (
            "a/vendor/LICENCE.md",
            "Ask us first.",
            UNRECOGNISED,
            "inherited",
            "a/vendor/LICENCE.md",
        ),
        ("a/vendor/v.c", "int v;", UNRECOGNISED, "inherited", "a/vendor/LICENCE.md"),
        ("b/LICENSE-MIT", "MIT License", "MIT", "own", None),
        (
            "b/LICENSE-APACHE",
            LONGEST_TEMPLATES["Apache-2.0"],
            "Apache-2.0",
            "own",
            None,
        ),
        ("b/tie.rs", "fn main() {}", "Apache-2.0", "inherited", "b/LICENSE-APACHE"),
        (
            "c/long.txt",
            "# note\n" * 150_000 + "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "own",
            None,
        ),
        (
            "c/gpl.txt",
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
            "own",
            None,
        ),
        ("c/page.txt", copyright_notice, PROPRIETARY, "own", None),
        (
            "c/story.txt",
            "She lost her driving licence on a rainy day.",
            None,
            "none",
            None,
        ),
        (None, "// SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1", "own", None),
        (None, None, None, "none", None),
    ]
    result_df = scan(spark, [case[:2] for case in cases])
    assert [
        row[1:]
        for row in collect_sorted(
            result_df, "doc_id", "license", "origin", "license_file"
        )
    ] == [c[2:] for c in cases]
    assert_native(result_df)


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [("A", "license apple apple pear"), ("B", "license plum")]
    texts = ["license apple kiwi", "license plum plum pear"]
    counts = [Counter(text.split()) for text in (*texts, *dict(templates).values())]
    vectors = [
        {
            term: (1 + math.log(n))
            * (1 + math.log(5 / (1 + sum(term in c for c in counts))))
            for term, n in doc_counts.items()
        }
        for doc_counts in counts
    ]

    def approx_cosine(left, right):
        dot = sum(weight * right.get(term, 0) for term, weight in left.items())
        return pytest.approx(
            dot / math.hypot(*left.values()) / math.hypot(*right.values())
        )

    result_df = scan(
        spark,
        [("x", text) for text in texts + texts[:1]],
        templates=templates,
        min_similarity=0.1,
    )
    expected_a = ("A", approx_cosine(*vectors[::2]))
    expected_b = ("B", approx_cosine(*vectors[1::2]))
    assert collect_sorted(result_df, "license", "similarity") == [
        expected_a,
        expected_a,
        expected_b,
    ]


def test_handles_empty_input(spark):
    assert scan(spark, []).isEmpty()
