"""Iterative graph algorithms over memberships (`member`, `group`) and over parent pointers.

Members are linked through the groups they share, and no step enumerates the pairs within a group, so the work stays
linear in the number of memberships. Each iteration is checkpointed to scratch space, which truncates lineage and
limits recomputation after an executor failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.operators.joins import sliced_join, adaptive_skew_join
from snapsync.scratch import materialize, save
from snapsync.sources.store import Store

MAX_UNSLICED_ROWS = 200_000

_CHECKPOINT_INTERVAL = 2
_PRUNE_THRESHOLD = 0.3


def _skew_safe_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, n_rows: int
) -> DataFrame:
    """Left join with salting for large inputs: as components merge, most rows end up sharing one join key."""
    if n_rows > MAX_UNSLICED_ROWS:
        return sliced_join(rows, lookup, key, n_rows)
    return adaptive_skew_join(rows, lookup, key, "left")


def _relabel(rows: DataFrame, column: str, labels: DataFrame, n_rows: int) -> DataFrame:
    """Replace `column` with its label from (`node`, `label`), leaving unmatched values unchanged."""
    labelled = _skew_safe_left_join(
        rows, labels.selectExpr(f"node AS {column}", "label AS _label"), column, n_rows
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lesser of its minimum neighbour and that node's minimum neighbour, by seeded hash."""
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.expr(f"min(struct(xxhash64({seed}, other) AS draw, other)) AS pick")
    )
    next_hops = min_neighbours.selectExpr("node AS via", "pick AS onward_pick")
    two_hops = adaptive_skew_join(
        min_neighbours.withColumn("via", F.col("pick.other")), next_hops, "via"
    )
    return two_hops.selectExpr("node", "least(pick, onward_pick).other AS label")


def connected_components(memberships: DataFrame) -> DataFrame:
    """Add `component` to each membership: an arbitrary representative member of its connected component.

    Neighbouring nodes are merged until no edge is left, which takes a logarithmic number of progressively smaller
    iterations even on long chains (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    group_stats = memberships.groupBy("group").agg(
        F.min("member").alias("component"), F.count("*").alias("n_members")
    )
    saved_stats = save(group_stats, n_memberships=F.sum("n_members"))
    components = saved_stats.rows.drop("n_members")
    n_memberships = saved_stats.metrics["n_memberships"] or 0
    non_null = memberships.dropna(subset="group")
    edges = _skew_safe_left_join(
        non_null, components, "group", n_memberships
    ).selectExpr("member AS a", "component AS b")
    label_maps = []
    while (remaining := save(edges.filter("a <> b").distinct())).n_rows:
        label_maps.append(
            label_map := save(
                _label_by_min_neighbour(remaining.rows, seed=len(label_maps))
            )
        )
        # Keep the original `a` until both endpoints are relabelled, so that the rows remain distinct.
        labels = label_map.rows.selectExpr("node AS a", "label")
        with_a_label = _skew_safe_left_join(
            remaining.rows, labels, "a", remaining.n_rows
        )
        edges = _relabel(
            with_a_label, "b", label_map.rows, remaining.n_rows
        ).selectExpr("label AS a", "b")
    if label_maps:
        labels = label_maps[-1].rows
        for previous_map in reversed(label_maps[:-1]):
            labels = _relabel(previous_map.rows, "label", labels, previous_map.n_rows)
        components = _relabel(components, "component", labels, saved_stats.n_rows)
    return _skew_safe_left_join(non_null, components, "group", n_memberships)


def shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `member` reachable from `sources`, its `distance` in group hops and `via`, its smallest predecessor.

    Runs a breadth-first search, appending each level to one table. Once enough of the remaining members have been
    expanded, their memberships are pruned, so later levels scan less data.
    """
    edges = memberships
    n_members = memberships.select("member").distinct().count()
    n_expanded = 0
    level = sources.selectExpr(
        "member", "0 AS distance", "if(false, member, NULL) AS via"
    )
    visited = Store(memberships.sparkSession).table("reached").create(level.schema)
    versions = [visited.version]
    while n_appended := visited.append(level):
        if n_expanded >= n_members * _PRUNE_THRESHOLD:
            expanded = (
                visited.read()
                .filter(F.col("distance") < len(versions) - 1)
                .select("member")
            )
            edges = materialize(
                adaptive_skew_join(edges, expanded, "member", "left_anti")
            )
            n_members, n_expanded = n_members - n_expanded, 0
        # A neighbour of the frontier is at most one level behind it, so older levels need no check.
        frontier, recent = (
            visited.read(since=versions[-lookback:][0]).select("member")
            for lookback in (1, 2)
        )
        groups = (
            adaptive_skew_join(edges, frontier, "member", "left_semi")
            .groupBy("group")
            .agg(F.min("member").alias("via"))
        )
        neighbours = (
            adaptive_skew_join(edges, groups, "group")
            .groupBy("member")
            .agg(F.min("via").alias("via"))
        )
        level = neighbours.join(recent, "member", "left_anti").withColumn(
            "distance", F.lit(len(versions))
        )
        n_expanded += n_appended
        visited.merge_small_parts()
        versions.append(visited.version)
    return visited.read()


def compute_pagerank(
    memberships: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the PageRank `score` and `n_groups` of each `member`. Scores start at 1 and their sum is preserved.

    Members divide their score equally among their groups, and groups divide their total among their members.
    """
    scores = memberships.groupBy("member").agg(
        F.count("*").alias("n_groups"), F.lit(1.0).alias("score")
    )
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        member_contribs = adaptive_skew_join(
            memberships,
            scores.selectExpr("member", "score / n_groups AS share"),
            "member",
        )
        group_contribs = adaptive_skew_join(
            memberships,
            member_contribs.groupBy("group").agg(F.avg("share").alias("share")),
            "group",
        )
        score = F.sum("share") * damping + (1 - damping)
        scores = group_contribs.groupBy("member").agg(
            F.count("*").alias("n_groups"), score.alias("score")
        )
    return scores


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve (`node`, `parent`) pointers to each node's `root` and `depth`; a cycle nulls both and sets `loops`.

    Uses pointer jumping, so every iteration doubles the distance covered. Depths are contiguous, so once an
    iteration resolves no new path, all remaining paths lead to a cycle.
    """
    paths = parents.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS done",
    )
    n_unresolved = None
    while True:
        checkpoint = save(paths, n_open=F.expr("count_if(NOT done)"))
        if checkpoint.metrics["n_open"] in (0, n_unresolved):
            break
        n_unresolved = checkpoint.metrics["n_open"]
        next_hops = checkpoint.rows.selectExpr(
            "node AS root", "struct(root, depth, done) AS onward"
        )
        extended = adaptive_skew_join(
            checkpoint.rows.filter("NOT done"), next_hops, "root", "left"
        ).selectExpr(
            "node",
            "coalesce(onward.root, root) AS root",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.done, true) AS done",
        )
        paths = checkpoint.rows.filter("done").unionByName(extended)
    return checkpoint.rows.selectExpr(
        "node",
        "if(done, root, NULL) AS root",
        "if(done, depth, NULL) AS depth",
        "NOT done AS loops",
    )
