"""Exact k-nearest-neighbour search on binary codes in one task, by multi-index hashing (Norouzi, Punjani, Fleet, 2014).

Each code is split into m segments, with one hash table per segment. Step s probes segment s mod m at a Hamming radius
of exactly s div m. Any code not found by step s differs in at least s + 1 bits, so a query can stop as soon as its k-th
verified distance is at most s.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from snapsync.llm.batches import concat_ranges, start_offsets

_MIN_SEGMENT_BITS = 4
_MAX_SEGMENT_BITS = 22
_CELLS_AT_ONCE = 1 << 19


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


class _SegmentTable:
    """Hash table that buckets codes by one segment of their bits."""

    def __init__(self, codes: np.ndarray, bits: np.ndarray) -> None:
        self.bits = bits.tolist()
        keys = self.keys(codes)
        self.members = np.argsort(keys).astype(np.int32)
        self.lengths = np.bincount(keys, minlength=1 << len(bits)).astype(np.int32)
        self.starts = start_offsets(self.lengths).astype(np.int32)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        keys = np.zeros(len(codes), np.int64)
        for bit in self.bits:
            keys = keys << 1 | codes[:, bit // 8] >> bit % 8 & 1
        return keys

    def probe(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, code) indices whose segments differ in exactly `radius` bits."""
        masks = np.flatnonzero(np.bitwise_count(np.arange(len(self.lengths))) == radius)
        if not len(masks):
            return
        keys = self.keys(queries)
        batch_size = max(1, _CELLS_AT_ONCE // len(masks))
        for offset in range(0, len(keys), batch_size):
            buckets = (keys[offset : offset + batch_size, None] ^ masks).ravel()
            non_empty = np.flatnonzero(self.lengths[buckets])
            batch_ids = (
                start_offsets(self.lengths[buckets[non_empty]]) // _CELLS_AT_ONCE
            )
            for probes in np.split(non_empty, np.flatnonzero(np.diff(batch_ids)) + 1):
                starts = self.starts[buckets[probes]]
                lengths = self.lengths[buckets[probes]]
                yield np.repeat(offset + probes // len(masks), lengths), self.members[
                    concat_ranges(starts, lengths)
                ]


class MultiIndex:
    """Multi-index over one or more binary codes, given as the rows of a byte matrix."""

    def __init__(self, codes: np.ndarray) -> None:
        self.n_bits = 8 * codes.shape[1]
        self.words = _to_uint64_words(codes)
        # Aim for about one code per bucket to balance probing cost against verification cost.
        segment_width = min(
            max(len(codes).bit_length(), _MIN_SEGMENT_BITS), _MAX_SEGMENT_BITS
        )
        segments = np.array_split(
            np.arange(self.n_bits), -(-self.n_bits // segment_width)
        )
        self.tables = [_SegmentTable(codes, bits) for bits in segments]
        self.n_verified = 0

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's `k` nearest codes, breaking ties by lowest index."""
        n_codes = len(self.words)
        query_words = _to_uint64_words(queries)
        # Neighbours are packed as distance * n_codes + row. Empty slots hold distinct sentinels above any distance.
        top_k = np.tile(
            (self.n_bits + 1) * n_codes + np.arange(min(k, n_codes)), (len(queries), 1)
        )
        pending = np.arange(len(queries))
        for step in range(self.n_bits + 1):
            radius, segment = divmod(step, len(self.tables))
            for query_ids, rows in self.tables[segment].probe(queries[pending], radius):
                query_ids = pending[query_ids]
                distances = np.bitwise_count(
                    query_words[query_ids] ^ self.words[rows]
                ).sum(axis=1, dtype=np.int64)
                self.n_verified += len(rows)
                _merge_neighbours(top_k, query_ids, distances * n_codes + rows)
            pending = pending[top_k[pending, -1] // n_codes > step]
            if not len(pending):
                break
        return np.divmod(top_k, n_codes)


def _merge_neighbours(
    top_k: np.ndarray, query_ids: np.ndarray, neighbours: np.ndarray
) -> None:
    """Merge verified neighbours into the sorted rows of `top_k` in place, deduplicating across segments."""
    is_closer = neighbours < top_k[query_ids, -1]
    if not is_closer.any():
        return
    query_ids = query_ids[is_closer]
    stride = top_k[:, -1].max() + 1
    changed = np.unique(query_ids)
    pool = np.unique(
        np.append(
            changed[:, None] * stride + top_k[changed],
            query_ids * stride + neighbours[is_closer],
        )
    )
    top_k[changed] = (
        pool[
            np.searchsorted(pool, changed * stride)[:, None] + np.arange(top_k.shape[1])
        ]
        % stride
    )
