"""Byte-level byte-pair encoding and decoding with the vocabulary and merges of a `tokenizer.json` file.

Each text is pre-tokenized into words. A word's bytes form a doubly linked list of symbols, and a priority queue orders
adjacent pairs by merge rank, so even a million-byte word takes O(n log n) steps. The vocabulary is broadcast, each
worker keeps a bounded cache of encoded words, and no shuffle is needed.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.llm.batches import iter_strings, chunk_text
from snapsync.llm.frames import column, text_column

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 64 << 20

_MAX_CACHED_WORDS = 650_000
_MAX_CACHED_LENGTH = 64
_ROWS_PER_DECODE = 256
_NO_SYMBOL = -1

# Letters and digits added after Unicode 16. The tokenizers library classifies them as other symbols.
_NEW_UNICODE_BMP = r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
_NEW_UNICODE_ASTRAL = (
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016ED3"
    r"\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DFFF\U0001E6C0-\U0001E6FF\U0002B73A-\U0002B73F"
    r"\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U0003FFFF"
)
_MAYBE_NEW_UNICODE_PATTERN = re.compile(rf"[{_NEW_UNICODE_BMP}\U00010000-\U0003FFFF]")


def _compile_pretokenizer(letter: str, digit: str) -> regex.Pattern:
    """Compile the standard byte-level split regex: contractions and runs of letters, digits, symbols or whitespace."""
    return regex.compile(
        rf"(?V1)'(?:[stmd]|re|ve|ll)| ?(?:{letter}+|{digit}+|[^\s{letter}{digit}]+)|\s+(?!\S)|\s+"
    )


_PRETOKENIZER_PATTERN = _compile_pretokenizer(r"\p{L}", r"\p{N}")
_LEGACY_PRETOKENIZER_PATTERN = _compile_pretokenizer(
    *(
        rf"[\p{{{category}}}--[{_NEW_UNICODE_BMP}{_NEW_UNICODE_ASTRAL}]]"
        for category in "LN"
    )
)


class Merges(NamedTuple):
    """BPE merge tables: `ranks[left][right]` is a pair's 1-based rank, and `results[rank]` is the merged token id."""

    ranks: list[dict[int, int]]
    results: list[int]

    @classmethod
    def of(cls, rules: Iterable[tuple[int, int, int]], vocab_size: int) -> Merges:
        """Build from (left, right, merged) ids in rank order. A trailing empty dict handles `_NO_SYMBOL` lookups."""
        merges = cls([{} for _ in range(vocab_size + 1)], [_NO_SYMBOL])
        for left, right, merged in rules:
            merges.ranks[left][right] = len(merges.results)
            merges.results.append(merged)
        return merges


class Vocabulary(NamedTuple):
    """Tokenizer data: id-to-bytes and byte-to-id lookups, the two `Merges` tables, and the added token ids."""

    tokens: list[bytes]
    byte_ids: list[int]
    merges: tuple[list[dict[int, int]], list[int]]
    added: dict[str, int]


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes represent themselves; the rest use code points from U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pretokenizer.get("add_prefix_space")
        or not pretokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix, suffix or dropout"
        )


def load_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Read a tokenizer file, by default `$TOKENIZER_DIR/byte_bpe_50k.json`. Executors do not need the file."""
    file = Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE))
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to be broadcast")
    config = json.loads(file.read_bytes())
    _validate_tokenizer_config(config)
    ids = config["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    bytes_by_id = {
        id_: bytes(map(alphabet.__getitem__, token))
        for token, id_ in ids.items()
        if token not in added
    }
    bytes_by_id |= {id_: token.encode() for token, id_ in added.items()}
    vocab_size = max(bytes_by_id) + 1
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    return Vocabulary(
        tokens=[bytes_by_id.get(id_, b"") for id_ in range(vocab_size)],
        byte_ids=[ids[character] for character in sorted(alphabet, key=alphabet.get)],
        merges=tuple(
            Merges.of(
                ((ids[left], ids[right], ids[left + right]) for left, right in pairs),
                vocab_size,
            )
        ),
        added=added,
    )


def merge_symbols(
    symbols: Iterable[int], ranks: list[dict[int, int]], results: list[int]
) -> list[int]:
    """Apply BPE merges to one word, lowest rank first, breaking ties from left to right.

    Each heap entry is packed into one integer, rank * size + position. Pairs invalidated by a merge are deleted lazily:
    an entry is skipped as stale when its rank no longer matches `pair_ranks` at its position.
    """
    # A single sentinel that never merges marks both the end of the word and, as index -1, its start.
    symbols = [*symbols, _NO_SYMBOL]
    size = len(symbols)
    pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)] + [None]
    heap = sorted([rank * size + pos for pos, rank in enumerate(pair_ranks) if rank])
    prev_positions = list(range(-1, size))
    next_positions = list(range(1, size))
    while heap:
        rank, pos = divmod(heappop(heap), size)
        if pair_ranks[pos] != rank:
            continue
        right_pos = next_positions[pos]
        prev_pos = prev_positions[pos]
        merged = symbols[pos] = results[rank]
        symbols[right_pos], pair_ranks[right_pos] = _NO_SYMBOL, None
        next_pos = next_positions[pos] = next_positions[right_pos]
        prev_positions[next_pos] = pos
        rank = pair_ranks[prev_pos] = ranks[symbols[prev_pos]].get(merged)
        if rank:
            heappush(heap, rank * size + prev_pos)
        rank = pair_ranks[pos] = ranks[merged].get(symbols[next_pos])
        if rank:
            heappush(heap, rank * size + pos)
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class Encoder(dict):
    """BPE encoder that also acts as a cache from words to token ids, packed as little-endian 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self._vocabulary = vocabulary
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __missing__(self, word: str) -> bytes:
        _, byte_ids, merges, _ = self._vocabulary
        ids = merge_symbols([byte_ids[byte] for byte in word.encode()], *merges)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= _MAX_CACHED_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                # Evict the newest entries, since frequent words tend to be cached early.
                for _ in range(_MAX_CACHED_WORDS // 4):
                    self.popitem()
            self[word] = packed
        return packed

    def _runs(self, text: str) -> Iterator[bytes]:
        for i, segment in enumerate(self._added.split(text)):
            if i % 2:
                yield struct.pack("<I", self._vocabulary.added[segment])
                continue
            for chunk in chunk_text(segment):
                pattern = (
                    _LEGACY_PRETOKENIZER_PATTERN
                    if not chunk.isascii() and _MAYBE_NEW_UNICODE_PATTERN.search(chunk)
                    else _PRETOKENIZER_PATTERN
                )
                yield b"".join(map(self.__getitem__, pattern.findall(chunk)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        ids, offsets = bytearray(), [0]
        for text in iter_strings(texts):
            for packed in self._runs(text):
                ids += packed
            offsets.append(len(ids) // 4)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(ids, "<i4"))


def decode_id_lists(id_lists: pa.Array, tokens: list[bytes]) -> Iterator[str]:
    """Yield the text for each id list by concatenating its token bytes and decoding them as UTF-8."""
    token_bytes = pa.array([*tokens, b""], pa.binary())
    for start in range(0, len(id_lists), _ROWS_PER_DECODE):
        batch = id_lists.slice(start, _ROWS_PER_DECODE)
        ids = np.asarray(batch.flatten().fill_null(-1))
        indices = np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens))
        offsets = np.cumsum([0, *batch.value_lengths().fill_null(0).to_pylist()])
        yield from iter_strings(
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, token_bytes.take(indices)), b""
            )
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    ids: str = "token_ids",
) -> DataFrame:
    """Tokenize each text into the `ids` column, with no truncation, padding or extra tokens.

    Added tokens such as `<|endoftext|>` are encoded as their own id. A null or empty text produces an empty list,
    duplicate rows get identical results, and empty input returns no rows.
    """
    # Python workers reuse their copy of a broadcast across tasks, so storing the encoder there preserves its cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": tuple(vocabulary)}
    )

    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return broadcast_state.value.setdefault(
            "encoder", Encoder(Vocabulary(*broadcast_state.value["vocabulary"]))
        ).encode(texts)

    return docs.withColumn(ids, bpe_encode(text_column(text)))


def decode_tokens(
    rows: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids: str = "token_ids",
    text: str = "text",
) -> DataFrame:
    """Decode the `ids` column, including added tokens, into the `text` column.

    A null or empty list produces an empty string, and null or unknown ids are skipped. Invalid UTF-8, for example from
    a list truncated mid-character, is replaced with U+FFFD.
    """
    broadcast_tokens = rows.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("string")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            decode_id_lists(id_lists, broadcast_tokens.value),
            pa.string(),
            size=len(id_lists),
        )

    return rows.withColumn(text, bpe_decode(column(ids)))
