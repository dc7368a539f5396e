"""Exact similarity join for edit distances of at most two, without an all-pairs comparison.

Each name is split into segments of roughly equal length. Two edits affect at most two segments, so the others appear
unchanged in any matching string. Names are therefore indexed by one signature per pair of segments, computed with that
pair removed. Terms probe for the same signatures, accounting for the possible length changes of the removed segments.
The number of signatures per string does not depend on its length.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.operators.joins import tiled_join
from snapsync.scratch import materialize

MAX_DISTANCE = 2

_SEGMENTS = 5
_SEGMENT_PAIRS = tuple(combinations(range(_SEGMENTS), 2))


def _segment_length_deltas(first: int, second: int) -> Iterable[tuple[int, int]]:
    """Return the length changes that two edits can cause in two segments. Adjacent segments are treated as one."""
    if second == first + 1:
        return ((delta, 0) for delta in range(-MAX_DISTANCE, MAX_DISTANCE + 1))
    return product((-1, 0, 1), repeat=2)


def _build_signatures(
    df: DataFrame, column: str, variants: Iterable[tuple[int, int, int, int]]
) -> DataFrame:
    """Build a `signature` per string and variant. A variant holds the segments `i` and `j` to omit and their length deltas."""

    def segment_start(segment: str) -> str:
        return f"int(({segment}) * n DIV {_SEGMENTS})"

    variant_structs = ", ".join(f"struct{variant}" for variant in variants)
    prefix = f"left({column}, {segment_start('i')})"
    middle = f"substr({column}, {segment_start('i + 1')} + growth_i + 1, {segment_start('j')} - {segment_start('i + 1')})"
    suffix = f"right({column}, n - {segment_start('j + 1')})"
    return (
        df.selectExpr(
            column, f"inline(array({variant_structs})) AS (i, j, growth_i, growth_j)"
        )
        .withColumn("n", F.expr(f"length({column}) - growth_i - growth_j"))
        .filter("n >= 0")
        .selectExpr(
            column, f"xxhash64(n, i, j, {prefix}, {middle}, {suffix}) AS signature"
        )
    )


def find_fuzzy_matches(
    terms: DataFrame, names: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all (`term`, `name`) pairs whose edit `distance` in code points is at most `max_distance` (1 or 2).

    Both inputs must contain distinct strings and are scanned twice. Short strings share signatures, so a tiled join is
    used to handle the skew.
    """
    if max_distance == 1:
        variants = [
            (segment, segment, delta, 0)
            for segment in range(_SEGMENTS)
            for delta in (-1, 0, 1)
        ]
    else:
        variants = [
            (*pair, *deltas)
            for pair in _SEGMENT_PAIRS
            for deltas in _segment_length_deltas(*pair)
        ]
    name_signatures = _build_signatures(
        names, "name", (variant for variant in variants if variant[2:] == (0, 0))
    )
    candidates = tiled_join(
        _build_signatures(terms, "term", variants),
        name_signatures,
        ["signature"],
        ("term", "name"),
    )
    scored = candidates.withColumn(
        "distance", F.levenshtein("term", "name", max_distance)
    )
    return scored.filter("distance >= 0").select("term", "name", "distance").distinct()


def find_closest_matches(terms: DataFrame, names: DataFrame) -> DataFrame:
    """Return the closest names within two edits of each `term`. Only unmatched terms are searched at the next distance."""
    names_as_terms = names.selectExpr("name AS term")
    exact_matches = terms.join(names_as_terms, "term", "left_semi").selectExpr(
        "term", "term AS name", "0 AS distance"
    )
    unmatched = materialize(terms.join(names_as_terms, "term", "left_anti"))
    one_edit_matches = materialize(find_fuzzy_matches(unmatched, names, 1))
    two_edit_matches = find_fuzzy_matches(
        unmatched.join(one_edit_matches, "term", "left_anti"), names
    )
    return exact_matches.unionByName(one_edit_matches).unionByName(two_edit_matches)
