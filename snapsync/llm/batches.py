"""Helpers for processing Arrow batches of text inside a task with bounded memory."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import Any, AnyStr

import numpy as np
import pyarrow as pa

CHUNK_LENGTH = 1 << 20

_ROWS_PER_BATCH = 64
_WORD_END_PATTERN = r"\S(?=[ \t-\r])"


def values(cells: pa.Array | pa.ChunkedArray) -> Iterator[Any]:
    """Yield the array's elements as Python values, converting in slices to avoid copying the whole batch."""
    for start in range(0, len(cells), _ROWS_PER_BATCH):
        yield from cells.slice(start, _ROWS_PER_BATCH).to_pylist()


def iter_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Iterate over the texts as UTF-8 bytes, treating nulls as empty."""
    return (text or b"" for text in values(texts.cast(pa.large_binary())))


def iter_strings(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Iterate over the texts as strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return (text.decode(errors="replace") for text in iter_bytes(texts))


def chunk_text(text: AnyStr, length: int = CHUNK_LENGTH) -> Iterator[AnyStr]:
    """Split the text into chunks of about `length`, breaking only where whitespace follows a word."""
    start = 0
    while len(text) - start > length:
        word_end = re.compile(
            _WORD_END_PATTERN if isinstance(text, str) else _WORD_END_PATTERN.encode()
        ).search(text, start + length)
        if not word_end:
            break
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Replace each span of the text with `replacement`, merging overlapping or adjacent spans first."""
    bounds = [0, *(bound for span in merge_spans(spans) for bound in span), len(text)]
    return replacement.join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )
