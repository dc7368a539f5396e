import sys
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapsync.functions import cells, hashing, lists, text
from snapsync.session import create_local_df
from tests.support import digest


def evaluate(spark, column_fn, values):
    df = create_local_df(spark, [(value,) for value in values], "cell string")
    return df.select(column_fn("cell")).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("row", "expected"),
    [
        ([None], "ef46db3751d8e999"),
        ([""], "ef46db3751d8e999"),
        (["ab", "c"], "6dbf78ec71e863e9"),
        (["a", "bc"], "959a86859bbfb189"),
        (["tt0000001", "5.7", "2000"], "0e69b440365c3af2"),
        (["tt0000002", None, ""], "45ab2009654eb94c"),
        (["nm0000001", "Zoë 東京"], "5db399cdbc20aff1"),
    ],
)
def test_fingerprints_match_known_values(spark, row, expected):
    fingerprint = hashing.fingerprint(F.lit(cell).cast("string") for cell in row)
    assert spark.range(1).select(hashing.to_hex(fingerprint)).first()[0] == expected


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.text()),
        min_size=10,
        max_size=40,
    )
)
def test_fingerprints_match_reference_xxh64_after_hex_round_trip(spark, rows):
    fingerprint = hashing.fingerprint(["a", "b"])
    result_df = create_local_df(spark, rows, "a string, b string").select(
        hashing.from_hex(hashing.to_hex(fingerprint))
    )
    assert [value for (value,) in result_df.collect()] == [
        int.from_bytes(digest(row), signed=True) for row in rows
    ]


def test_handles_null_markers_and_blank_values(spark):
    values = [None, "", "\\N", "NA", " \\N", "N", "\\n"]
    assert evaluate(spark, cells.marker_to_null, values) == [
        None,
        "",
        None,
        *values[3:],
    ]
    assert evaluate(spark, cells.blank_to_null, values) == [
        None,
        None,
        None,
        *values[3:],
    ]
    assert evaluate(spark, cells.is_blank, values) == [True] * 3 + [False] * 4


def test_type_conversions_return_null_for_invalid_values(spark):
    invalid = [
        None,
        "",
        "NA",
        "-3",
        "+3",
        "1e3",
        " 5",
        "5 ",
        "５",
        "5\n",
        "5\u2028",
        "1234567890",
        "NaN",
        "7.",
        "100.0",
    ]
    nulls = [None] * len(invalid)
    assert evaluate(spark, cells.to_integer, ["007", "999999999", *invalid]) == [
        7,
        999_999_999,
        *nulls,
    ]
    assert evaluate(
        spark, lambda cell: cells.parse_rating(cell).cast("double"), ["05.7", *invalid]
    ) == [5.7, *nulls]
    assert evaluate(spark, cells.to_flag, ["0", "1", "true", *invalid]) == [
        False,
        True,
        None,
        *nulls,
    ]


def test_tokenizes_comma_separated_lists(spark):
    values = [
        "Comedy, Drama",
        "A,B,C,D",
        "News,,News,War",
        "\\N",
        "Ne\\Nws",
        "War\xa0",
        None,
    ]
    expected = [
        ["Comedy", "Drama"],
        ["A", "B", "C"],
        ["News"],
        [],
        ["News"],
        ["War\xa0"],
        None,
    ]
    assert (
        evaluate(spark, lambda cell: lists.tokenize_list(cell, 3), values) == expected
    )


def test_parses_only_well_formed_json_string_arrays(spark):
    invalid = [
        "['a']",
        '["a",]',
        "[1]",
        '["a"]]',
        '["a\x1fb"]',
        '["\\q"]',
        "[NULL]",
        '["a" "b"]',
        "",
    ]
    assert evaluate(spark, lists.json_strings, invalid) == [None] * len(invalid)
    long_json_array = "[" + ",".join(['"a\\"\\u00e9"'] * 50_000) + ",null]"
    assert evaluate(spark, lists.json_strings, [long_json_array]) == [
        ['a"é'] * 50_000 + [None]
    ]


def test_fold_matches_unicode_decomposition(spark):
    def reference_fold(value):
        decomposed = unicodedata.normalize("NFD", value)
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ).lower()

    decomposable = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.normalize("NFD", c) != c
    ]
    values = [
        " ".join(decomposable[start : start + 50])
        for start in range(0, len(decomposable), 50)
    ]
    values += ["", "ASCII Only", "Stra\xdfe\xa0５\x1f", "Zoe\u0308 한 É", "Øre"]
    assert evaluate(spark, text.fold, [*values, None]) == [
        *map(reference_fold, values),
        None,
    ]


def test_tokenizes_and_detects_words(spark):
    assert evaluate(spark, text.words, ["It's  ZOË, 霧の谷 2!"]) == [
        ["it", "s", "zoë", "霧の谷", "2"]
    ]
    assert evaluate(spark, text.has_words, [None, "", "?! 🎬 ½", "５", "é"]) == [
        False,
        False,
        False,
        True,
        True,
    ]
