import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapsync.llm import bpe
from snapsync.llm.bpe import (
    Encoder,
    Merges,
    decode_id_lists,
    decode_tokens,
    encode_texts,
    load_vocabulary,
    merge_symbols,
)
from snapsync.llm.queries import bpe_round_trip
from snapsync.session import create_local_df
from tests.llm.support import collect_by_id, documents, table, with_conflicting_columns
from tests.support import collect_sorted

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1f",
    "'s",
    "'LL",
    "a",
    "the",
    "7",
    "!",
    "é",
    "😀",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ[bpe.TOKENIZER_DIR_ENV_VAR])


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library(folder):
    return Tokenizer.from_file(str(folder / bpe.DEFAULT_TOKENIZER_FILE))


def test_merges_apply_by_rank_then_left_to_right():
    assert merge_symbols([1, 1, 1], *Merges.of([(1, 1, 2)], 3)) == [2, 1]
    assert merge_symbols([1, 2, 3], *Merges.of([(2, 3, 5), (1, 2, 4)], 6)) == [1, 5]
    # The stale entry for (1, 2) must not cause (1, 5) to merge before (5, 9).
    assert merge_symbols(
        [1, 2, 3, 9], *Merges.of([(2, 3, 5), (1, 2, 4), (5, 9, 7), (1, 5, 6)], 10)
    ) == [1, 7]
    assert merge_symbols([], *Merges.of([], 0)) == []


def test_word_cache_is_bounded(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "_MAX_CACHED_WORDS", 8)
    encoder = Encoder(vocabulary)
    text = " ".join(map(str, range(100)))
    assert (
        encoder.encode(pa.array([text])).to_pylist() == [library.encode(text).ids]
        and len(encoder) <= 8
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
def test_encoding_matches_tokenizers_library(vocabulary, library, text):
    token_ids = Encoder(vocabulary).encode(pa.array([text]))
    assert token_ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert list(decode_id_lists(token_ids, vocabulary.tokens)) == [text]


def test_pretokenizer_character_classes_match_tokenizers_library(library):
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    for offset in range(0, len(code_points), 4096):
        text = "".join(
            f"a{character}1{character}!"
            for character in map(chr, code_points[offset : offset + 4096])
        )
        expected = [
            text[start:end]
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert bpe._LEGACY_PRETOKENIZER_PATTERN.findall(text) == expected
        assert (
            bpe._MAYBE_NEW_UNICODE_PATTERN.search(text)
            or bpe._PRETOKENIZER_PATTERN.findall(text) == expected
        )


def test_round_trip_handles_edge_case_rows(spark, vocabulary, library):
    texts = [None, "", "again", "again", "ab" * 50_000, "some  words\n\n" * 90_000]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, texts)), vocabulary
    )
    rows_by_id = collect_by_id(decode_tokens(encoded_df, vocabulary, text="decoded"))
    for doc_id, text in enumerate(texts):
        assert (
            rows_by_id[doc_id]["token_ids"]
            == library.encode(text or "", add_special_tokens=False).ids
        )
        assert (rows_by_id[doc_id]["decoded"], rows_by_id[doc_id]["a.b"]) == (
            text or "",
            "extra",
        )
    assert encode_texts(documents(spark, []), vocabulary).isEmpty()


def test_decoding_tolerates_invalid_and_truncated_token_lists(
    spark, vocabulary, library
):
    truncated_ids = library.encode("a😀").ids[:-1]
    tokens_df = create_local_df(
        spark,
        enumerate([None, [], [64, None, -1, 10**6, 65], truncated_ids]),
        "number int, token_ids array<int>",
    )
    decoded_df = decode_tokens(tokens_df.coalesce(1), vocabulary)
    assert [text for _, text in collect_sorted(decoded_df, "number", "text")] == [
        "",
        "",
        "ab",
        library.decode(truncated_ids),
    ]


def test_rejects_non_byte_level_tokenizer(folder):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(folder / "word_bpe_49k.json")


def test_report_matches_tokenizers_library(spark, catalogue, library):
    expected = []
    for doc in table(catalogue, "documents"):
        token_ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            library.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted(bpe_round_trip(spark, catalogue)) == sorted(expected)
