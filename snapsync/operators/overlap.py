"""Exact set-overlap joins that avoid enumerating all pairs within large groups.

Both use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with elements sorted by ascending frequency, two sets
with sufficient overlap must share an element in their prefixes.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.operators.joins import adaptive_skew_join, tiled_join
from snapsync.operators.sequences import add_row_numbers
from snapsync.scratch import materialize

_PAIR_COLUMNS = ["member_a", "member_b"]


def find_similar_sets(
    elements: DataFrame, min_jaccard: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all set pairs with a Jaccard similarity of at least `min_jaccard`, from distinct (`set_id`, `element`) rows.

    Returns `set_a` (the smaller id), `set_b`, `n_shared` and `jaccard`. Identical sets are deduplicated by a 128-bit
    digest for the search and expanded again in the result.
    """
    elements = materialize(elements)
    digest = "struct(bit_xor(xxhash64(element)) AS low, bit_xor(xxhash64(1, element)) AS high) AS digest"
    sets = (
        elements.groupBy("set_id")
        .agg(F.count("*").alias("size"), F.expr(digest))
        .filter(f"size >= {min_size}")
    )
    canonical_sets = sets.groupBy("digest", "size").agg(
        F.min("set_id").alias("kind"), F.count("*").alias("n_copies")
    )
    id_mapping = materialize(
        adaptive_skew_join(sets, canonical_sets, ["digest", "size"]).drop("digest")
    )

    distinct_sets = id_mapping.filter("set_id = kind")
    similar_pairs = _find_similar_distinct_sets(
        adaptive_skew_join(elements, distinct_sets, "set_id", "left_semi"), min_jaccard
    )
    duplicated_sets = distinct_sets.filter("n_copies > 1")
    identical_pairs = duplicated_sets.selectExpr(
        "kind AS a", "kind AS b", "size AS n_shared", "1D AS jaccard"
    )

    left = similar_pairs.unionByName(identical_pairs).join(
        id_mapping.selectExpr("kind AS a", "set_id AS left_id"), "a"
    )
    pairs = tiled_join(
        materialize(left),
        id_mapping.selectExpr("kind AS b", "set_id AS right_id"),
        ["b"],
        ("left_id", "right_id"),
    )
    return pairs.filter("a <> b OR left_id < right_id").selectExpr(
        "least(left_id, right_id) AS set_a",
        "greatest(left_id, right_id) AS set_b",
        "n_shared",
        "jaccard",
    )


def _find_similar_distinct_sets(
    elements: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    def meets_threshold(overlap: str, size_a: str, size_b: str) -> str:
        return f"({overlap}) * {min_jaccard.denominator} >= ({size_a} + {size_b} - ({overlap})) * {min_jaccard.numerator}"

    frequencies = elements.groupBy("element").agg(F.count("*").alias("frequency"))
    ranked = add_row_numbers(
        adaptive_skew_join(elements, frequencies, "element"),
        ["set_id"],
        ["frequency", "element"],
    )
    # The overlap of two sets is bounded by either set's suffix length (`rest`) from their rarest shared element.
    shared_elements = materialize(
        ranked.filter("frequency > 1").selectExpr(
            "element", "set_id", "group_size", "group_size - row_no + 1 AS rest"
        )
    )
    smaller = shared_elements.toDF("element", "a", "size_a", "rest_a")
    larger = shared_elements.toDF("element", "b", "size_b", "rest_b")
    prefix_matches = tiled_join(
        smaller.filter(meets_threshold("rest_a", "size_a", "size_a")),
        larger.filter(meets_threshold("rest_b", "rest_b", "size_b")),
        ["element"],
        ("a", "b"),
    )
    candidates = (
        prefix_matches.filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(meets_threshold("least(rest_a, rest_b)", "size_a", "size_b"))
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )
    intersections = candidates.join(smaller.select("a", "element"), "a").join(
        larger.select("b", "element"), ["b", "element"]
    )
    return (
        intersections.groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("n_shared"))
        .filter(meets_threshold("n_shared", "size_a", "size_b"))
        .selectExpr(
            "a", "b", "n_shared", "n_shared / (size_a + size_b - n_shared) AS jaccard"
        )
    )


def find_recurring_pairs(memberships: DataFrame) -> DataFrame:
    """Find member pairs that share groups in at least two families, from distinct (`member`, `group`, `family`) rows.

    Returns `member_a` (the smaller), `member_b`, `n_groups` and `n_families`. Such a pair shares a family that is not
    the largest of either member, so candidates are generated with each member's largest family excluded. The one
    shared family this can miss is then looked up per candidate. The largest family overall is never self-joined.
    """
    memberships = materialize(memberships)
    group_sizes = memberships.groupBy("family", "group").agg(F.count("*").alias("size"))
    weights = (
        group_sizes.groupBy("family")
        .agg(F.expr("sum(double(size) * (size - 1)) AS weight"))
        .filter("weight > 0")
    )
    group_counts = memberships.groupBy("member", "family").agg(
        F.count("*").alias("n_attended")
    )
    member_families = materialize(adaptive_skew_join(group_counts, weights, "family"))
    largest_families = (
        member_families.groupBy("member")
        .agg(
            F.max(F.struct("weight", "family")).alias("largest"),
            F.count("*").alias("n_families"),
        )
        .filter("n_families > 1")
        .drop("n_families")
    )
    prefix = materialize(
        adaptive_skew_join(memberships, largest_families, "member").filter(
            "family <> largest.family"
        )
    )

    prefix_matches = tiled_join(
        prefix.selectExpr(
            "group", "family", "member AS member_a", "largest AS largest_a"
        ),
        prefix.selectExpr("group", "member AS member_b", "largest AS largest_b"),
        ["group"],
        ("member_a", "member_b"),
    )
    # Of the two members' largest families, only the smaller can contain both members.
    candidates = materialize(
        prefix_matches.filter("member_a < member_b")
        .groupBy(*_PAIR_COLUMNS, F.expr("least(largest_a, largest_b).family AS hidden"))
        .agg(
            F.count("*").alias("n_groups"),
            F.count_distinct("family").alias("n_families"),
        )
    )
    excluded_counts = _count_shared_groups(
        candidates.select(*_PAIR_COLUMNS, F.col("hidden").alias("family")),
        memberships,
        member_families,
    )
    totals = candidates.join(excluded_counts, _PAIR_COLUMNS, "left").selectExpr(
        *_PAIR_COLUMNS,
        "n_groups + coalesce(n_shared, 0) AS n_groups",
        "n_families + int(n_shared IS NOT NULL) AS n_families",
    )
    return totals.filter("n_families > 1")


def _count_shared_groups(
    pairs: DataFrame, memberships: DataFrame, group_counts: DataFrame
) -> DataFrame:
    """Count the groups each pair shares in its `family` as `n_shared`, probing from the member with fewer groups."""
    for side in "ab":
        side_counts = group_counts.selectExpr(
            f"member AS member_{side}", "family", f"n_attended AS n_{side}"
        )
        pairs = pairs.join(side_counts, [f"member_{side}", "family"])
    probes = pairs.selectExpr(
        *_PAIR_COLUMNS,
        "family",
        "if(n_a < n_b, member_a, member_b) AS member",
        "if(n_a < n_b, member_b, member_a) AS other",
    )
    return (
        tiled_join(
            materialize(probes), memberships, ["member", "family"], ("other", "group")
        )
        .join(
            memberships.selectExpr("member AS other", "group"),
            ["other", "group"],
            "left_semi",
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("n_shared"))
    )
