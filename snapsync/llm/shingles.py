"""Word shingling and a set similarity join over a bounded number of sets within one task.

Candidates are pruned with the PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008). Each set is an array of 64-bit shingle
hashes in a global rarest-first order. Any fixed order gives the same result; rarest-first yields the fewest candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

from snapsync.llm.batches import chunk_text, concat_ranges, start_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SUFFIX_PARTS = 8


@dataclass(frozen=True)
class SimilaritySpec:
    """Two texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def least_partner(self, size):
        """Return the minimum size of any match for a set of this size, which is also their minimum overlap."""
        numerator, denominator = self.ratio
        return -(-size * numerator // denominator)

    def least_overlap(self, size, other_size):
        """Return the minimum number of shared shingles for sets of these sizes to match."""
        numerator, denominator = self.ratio
        return -(-(size + other_size) * numerator // (numerator + denominator))


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's shingles. A text shorter than one shingle counts as one.

    The text is split on ASCII whitespace, and A-Z is lowercased.
    """
    words = chain.from_iterable(map(bytes.split, chunk_text(text.lower())))
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
    hashes = word_hashes
    for offset in range(1, min(shingle_words, len(word_hashes))):
        mixed = hashes[:-1] * _HASH_MULTIPLIER
        hashes = (mixed ^ (mixed >> 32)) + word_hashes[offset:]
    hashes.sort()
    is_duplicate = hashes[1:] == hashes[:-1]
    return (
        np.delete(hashes, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else hashes
    )


def cells(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map shingle hashes to bucket indices in a frequency table. `n_buckets` must be a power of two."""
    return (hashes >> (65 - n_buckets.bit_length())).view(np.int64)


def argsort_by_frequency(
    sorted_hashes: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Return the indices that sort shingles by bucket frequency, then by hash."""
    return frequencies.take(cells(sorted_hashes, len(frequencies))).argsort(
        kind="stable"
    )


class PrefixIndex:
    """Inverted index over set prefixes. The sets must be non-empty and sorted by size."""

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        frequencies: np.ndarray,
        similarity: SimilaritySpec,
    ) -> None:
        self.similarity = similarity
        self.sizes = np.array([len(hashes) for hashes in sets])
        self.starts = start_offsets(self.sizes)
        unique_hashes, inverse = np.unique(np.concatenate(sets), return_inverse=True)
        ranks = np.argsort(argsort_by_frequency(unique_hashes, frequencies))
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        self.n_tokens = len(unique_hashes)
        # A token is a shingle's frequency rank. `entries` is sorted by set, then rarest first, for binary search.
        self.entries = np.sort(set_ids * self.n_tokens + ranks[inverse])
        self.tokens = self.entries % self.n_tokens
        # A probe set is never smaller than its candidates, so the indexed prefix can be shorter than the probe prefix.
        indexed = concat_ranges(
            self.starts,
            self.sizes - similarity.least_overlap(self.sizes, self.sizes) + 1,
        )
        postings = indexed[np.argsort(self.tokens[indexed], kind="stable")]
        self.posting_sets = set_ids[postings]
        self.posting_places = postings - self.starts[self.posting_sets]
        self.posting_keys = self.tokens[postings] * len(sets) + self.posting_sets

    def links(
        self, join_sides: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, indices of earlier matching sets). With `join_sides`, only match across sides."""
        in_probe = np.zeros(self.n_tokens, np.uint8)
        for probe, (start, size) in enumerate(
            zip(self.starts.tolist(), self.sizes.tolist(), strict=True)
        ):
            tokens = self.tokens[start : start + size]
            prefix = tokens[: size - self.similarity.least_partner(size) + 1]
            candidates, n_shared, probe_pos, candidate_pos = self._join_on_prefix(
                probe, prefix
            )
            n_needed = (
                self.similarity.least_overlap(size, self.sizes[candidates]) - n_shared
            )
            # Positional filter: enough tokens must follow the last shared prefix token to reach the minimum overlap.
            mask = (
                np.minimum(size - probe_pos, self.sizes[candidates] - candidate_pos)
                >= n_needed
            )
            if join_sides is not None:
                mask &= join_sides[candidates] != join_sides[probe]
            if not mask.any():
                continue
            candidates = candidates[mask]
            upper_bound = self._suffix_bound(
                tokens, len(prefix), candidates, probe_pos[mask], candidate_pos[mask]
            )
            candidates = candidates[upper_bound >= n_needed[mask]]
            in_probe[tokens] = 1
            sizes = self.sizes[candidates]
            hits = in_probe.take(
                self.tokens.take(concat_ranges(self.starts[candidates], sizes))
            )
            in_probe[tokens] = 0
            overlaps = np.add.reduceat(hits, start_offsets(sizes), dtype=np.int64)
            yield probe, candidates[
                overlaps >= self.similarity.least_overlap(size, sizes)
            ]

    def _join_on_prefix(self, probe: int, prefix: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find the earlier sets that pass the length filter and share prefix tokens with the probe.

        Returns the distinct candidates, their shared token counts, and the position after the last match in both sets.
        """
        min_set_id = np.searchsorted(
            self.sizes, self.similarity.least_partner(self.sizes[probe])
        )
        starts = np.searchsorted(
            self.posting_keys, prefix * len(self.sizes) + min_set_id
        )
        lengths = (
            np.searchsorted(self.posting_keys, prefix * len(self.sizes) + probe)
            - starts
        )
        postings = concat_ranges(starts, lengths)
        matched_sets = self.posting_sets[postings]
        n_shared = np.bincount(matched_sets, minlength=probe)
        last_match = np.zeros(probe, np.int64)
        np.maximum.at(last_match, matched_sets, np.arange(len(matched_sets)))
        candidates = np.flatnonzero(n_shared)
        probe_pos = (
            np.searchsorted(np.cumsum(lengths), last_match[candidates], side="right")
            + 1
        )
        return (
            candidates,
            n_shared[candidates],
            probe_pos,
            self.posting_places[postings[last_match[candidates]]] + 1,
        )

    def _suffix_bound(
        self,
        tokens: np.ndarray,
        n_prefix: int,
        set_ids: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on suffix overlap: split both at the same pivots and sum the shorter part lengths."""
        pivots = np.arange(n_prefix, len(tokens), len(tokens) // _SUFFIX_PARTS + 1)
        splits = np.searchsorted(
            self.entries, set_ids[:, None] * self.n_tokens + tokens[pivots]
        )
        part_sizes = np.diff(
            np.column_stack(
                [
                    candidate_pos,
                    splits - self.starts[set_ids, None],
                    self.sizes[set_ids],
                ]
            )
        )
        probe_splits = np.broadcast_to([*pivots, len(tokens)], part_sizes.shape)
        return np.minimum(
            np.diff(probe_splits, prepend=probe_pos[:, None]), part_sizes
        ).sum(axis=1)
