"""Tests for secret detection and redaction. All keys, passwords, accounts and hosts in this file are fake."""

import hashlib
import random
import re

from snapsync.llm.credentials import find_secrets, redact_secrets
from snapsync.llm.queries import secret_findings
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "Zq8xT2mW9vLp4Rk7Yn1Bs6Hd3Gj5Uc0E/MadeUp+"
HEX_TOKEN = "0123456789abcdef" * 2

HIGH_CONFIDENCE_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def find_high_confidence_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in HIGH_CONFIDENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_secrets(spark, texts):
    rows_by_id = collect_by_id(find_secrets(documents(spark, texts)))
    return [
        [
            (
                finding["kind"],
                text[finding["value_start"] : finding["value_end"]],
                finding["credential"],
            )
            for finding in rows_by_id[doc_id]["secrets"]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_high_confidence_findings_match_reference_patterns(spark):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "PassWD",
        *"=: '\"",
        "abc",
        "\n",
        "😀",
        "AKIA",
        "A1B2C3D4",
        HEX_TOKEN[:12],
    ]
    rng = random.Random(2)
    texts = [None, "", *("".join(rng.choices(fragments, k=40)) for _ in range(2000))]
    texts += [f"{'é lorem ' * 200_000}token={HEX_TOKEN} {FAKE_ACCESS_KEY}"] * 2
    rows_by_id = collect_by_id(find_secrets(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        spans = [
            (finding["kind"], finding["start"], finding["end"])
            for finding in rows_by_id[doc_id]["secrets"]
            if finding["strong"]
        ]
        assert spans == find_high_confidence_spans(text)


def test_low_confidence_findings_require_nearby_complementary_match(spark):
    unpaired_texts = [
        FAKE_SECRET_KEY,
        "pwd=x1y",
        "user=bob host=db.example",
        "pwd=x1y pin=1234",
        "user=bob password=${PASSWORD}",
    ]
    separated_texts = [
        "user=bob\n\npwd=x1y",
        "user=bob\n[other]\npwd=x1y",
        f"user=bob{' ' * 197}pwd=x1y",
    ]
    paired_texts = [
        f"user=bob{' ' * 196}pwd=x1y",
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}",
    ]
    paired_texts += ["db://ann:s3!x@db.example:5432/a\n\n10.0.0.1 pin: 987"]
    assert collect_detected_secrets(
        spark, unpaired_texts + separated_texts + paired_texts
    ) == [
        *[[]] * len(unpaired_texts + separated_texts),
        [("account", "bob", 0), ("password", "x1y", 0)],
        [("access", FAKE_ACCESS_KEY, 0), ("random_key", FAKE_SECRET_KEY, 0)],
        [
            *(
                ("url_user", "ann", 0),
                ("url_password", "s3!x", 0),
                ("url_host", "db.example:5432", 0),
            ),
            *(("ip_address", "10.0.0.1", 1), ("password", "987", 1)),
        ],
    ]


def test_span_covers_full_match_and_contains_value(spark):
    (row,) = find_secrets(documents(spark, [f"😀 Token = '{HEX_TOKEN}'"])).collect()
    spans = [
        (
            finding.kind,
            finding.start,
            finding.end,
            finding.value_start,
            finding.value_end,
        )
        for finding in row.secrets
    ]
    assert spans == [("assign", 2, 43, 11, 43), ("hex", 11, 43, 11, 43)]


def test_groups_many_adjacent_findings_into_one_credential(spark):
    (findings,) = collect_detected_secrets(spark, ["user=bob pwd=x1y\n" * 5000])
    assert len(findings) == 10_000 and {credential for *_, credential in findings} == {
        0
    }


def test_redaction_masks_secrets_and_preserves_other_data(spark):
    texts = [f'é token = "{HEX_TOKEN}" for user=bob.', "user=bob", None, ""]
    docs_df = with_conflicting_columns(documents(spark, texts))
    redacted_df = redact_secrets(docs_df)
    redacted_text = 'é token = "[REDACTED]" for user=[REDACTED]'
    expected = [
        (0, redacted_text, len(redacted_text)),
        (1, texts[1], 8),
        (2, None, None),
        (3, "", 0),
    ]
    assert collect_sorted(redacted_df, "doc_id", "text", "n_chars") == expected
    assert redacted_df.dtypes == docs_df.dtypes
    assert_conflicting_columns_preserved(redacted_df)
    assert collect_detected_secrets(spark, [redacted_text]) == [[]]


def test_handles_empty_input(spark):
    assert (
        find_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )


def test_report_matches_reference_patterns(spark, catalogue):
    rows_by_id = collect_by_id(secret_findings(spark, catalogue))
    for doc in table(catalogue, "documents"):
        row, spans = rows_by_id.pop(doc["doc_id"]), find_high_confidence_spans(
            doc["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind, *_ in HIGH_CONFIDENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
    assert not rows_by_id
