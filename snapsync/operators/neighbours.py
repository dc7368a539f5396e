"""Nearest neighbour search by cosine similarity.

Inputs have a unique bigint `id` and a valid `vector`. Results have `query_id`, `place`, `id` and `cosine`, where
`place` is the 1-based rank by descending cosine similarity, with ties broken by id.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.functions.kernels import cosine_top_k, cosine_top_k_in_cells, to_matrix
from snapsync.operators.clustering import CellTree
from snapsync.operators.dedupe import top_k_per_group
from snapsync.operators.joins import (
    TILE_COLUMNS,
    assign_tiles,
    adaptive_skew_join,
    tile_groups,
)
from snapsync.scratch import materialize, save
from snapsync.session import create_local_df, estimate_num_partitions

MAX_BROADCAST_BYTES = 64 << 20
TILE_VECTORS = 16_384
VECTORS_PER_CELL = 1024
BRANCH_TILE_VECTORS = 1 << 18
BRANCH_TILE_PAIRS = 1 << 30
TILES_PER_CORE = 8
MAX_BROADCAST_GROUPS = 1 << 19

_MATCHES_SCHEMA = "query_id bigint, id bigint, cosine double"

# A vector, or the list of its matches, needs about as much sort memory as this many narrow rows.
_ROWS_PER_VECTOR = 8

# A scan upcasts this many elements to double precision at a time, regardless of vector length and batch size.
SCAN_BATCH_ELEMENTS = 1 << 20


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches, ["query_id"], [F.desc("cosine"), "id"], k).select(
        "query_id", "place", "id", "cosine"
    )


def exact_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the `k` nearest corpus vectors for each query.

    If the queries fit in `max_broadcast_bytes`, they are broadcast and the corpus is scanned once without a shuffle.
    Otherwise both sides are split into tiles. Either way a task emits only its local top `k` for each query.
    """
    saved_queries = save(
        queries.select("id", "vector"), n_bytes=F.expr("sum(8L * (size(vector) + 1))")
    )
    if not saved_queries.n_rows:
        return _top_k_matches(
            create_local_df(corpus.sparkSession, [], _MATCHES_SCHEMA), k
        )
    if saved_queries.metrics["n_bytes"] > max_broadcast_bytes:
        single_cell = [
            side.select("id", "vector", F.lit(0).alias("cell"))
            for side in (saved_queries.rows, corpus)
        ]
        return _top_k_matches(
            _match_within_cells(single_cell[0], materialize(single_cell[1]), k), k
        )

    query_table = saved_queries.rows.toArrow()
    queries_bc = corpus.sparkSession.sparkContext.broadcast(
        (np.asarray(query_table["id"]), to_matrix(query_table["vector"]))
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, SCAN_BATCH_ELEMENTS // queries_bc.value[1].shape[1])
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            yield from cosine_top_k(
                *queries_bc.value,
                np.asarray(chunk["id"]),
                to_matrix(chunk["vector"]),
                k,
            ).to_batches()

    return _top_k_matches(
        corpus.select("id", "vector").mapInArrow(scan_partition, _MATCHES_SCHEMA), k
    )


def _match_within_cells(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Compare queries and corpus vectors in the same `cell`, using one matrix product per tile of bounded size."""

    def match_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table(
                {
                    "query_id": left["id"][:0],
                    "id": right["id"][:0],
                    "cosine": np.zeros(0),
                }
            )
        arrays = [
            np.asarray(left["id"]),
            to_matrix(left["vector"]),
            np.asarray(right["id"]),
            to_matrix(right["vector"]),
        ]
        return cosine_top_k(*arrays, k)

    tile_key = ["cell", *TILE_COLUMNS]
    left, right = tile_groups(queries, corpus, ["cell"], ("id", "id"), TILE_VECTORS)
    return (
        left.groupBy(*tile_key)
        .cogroup(right.toDF(*right.columns).groupBy(*tile_key))
        .applyInArrow(match_tile, _MATCHES_SCHEMA)
    )


def _match_within_branches(
    probes: DataFrame, members: DataFrame, n_siblings: int, k: int
) -> DataFrame:
    """Compare each query with the members of its `cells`, in tiles bounded by both vector count and pair count.

    A query's cells are mostly siblings, so it is shuffled once per branch of `n_siblings` cells rather than once per
    cell. Its top `k` matches in the branch are returned as one row.
    """
    branch_expr = f"explode(array_distinct(transform(cells, cell -> cell DIV {n_siblings}))) AS branch"
    branch_cells = F.expr(f"filter(cells, cell -> cell DIV {n_siblings} = branch)")
    queries = probes.selectExpr("*", branch_expr).withColumn("cells", branch_cells)
    corpus = members.withColumn("branch", F.expr(f"cell DIV {n_siblings}"))

    probed_cells = queries.select("branch", F.posexplode("cells").alias("nth", "cell"))
    combined = probed_cells.unionByName(
        corpus.select("branch", "cell"), allowMissingColumns=True
    )
    cell_aggs = (
        "count_if(nth = 0) AS n_queries",
        "count(nth) AS n_visits",
        "count_if(nth IS NULL) AS n_members",
    )
    branch_aggs = (
        "sum(n_queries) AS n_queries",
        "sum(n_members) AS n_held",
        "sum(double(n_visits) * n_members) AS n_pairs",
    )
    cell_stats = combined.groupBy("branch", "cell").agg(*map(F.expr, cell_aggs))
    branch_stats = cell_stats.groupBy("branch").agg(*map(F.expr, branch_aggs))
    workload = save(
        branch_stats,
        n_pairs=F.sum("n_pairs"),
        n_vectors=F.expr("sum(n_queries + n_held)"),
    )
    # Each extra tile replicates the members, so split the pairs only as far as the available cores justify.
    spark = probes.sparkSession
    tile_key = ["branch", *TILE_COLUMNS]
    pairs_per_tile = workload.metrics["n_pairs"] / (
        TILES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    n_right = F.greatest(F.lit(1), F.ceil(F.col("n_held") / BRANCH_TILE_VECTORS))
    n_left_by_pairs = F.ceil(
        F.col("n_pairs") / max(BRANCH_TILE_PAIRS, pairs_per_tile) / n_right
    )
    n_left = F.greatest(
        F.lit(1), F.ceil(F.col("n_queries") / BRANCH_TILE_VECTORS), n_left_by_pairs
    )
    grid_sizes = workload.rows.select(
        "branch",
        n_left.cast("int").alias("n_left"),
        n_right.cast("int").alias("n_right"),
    )
    n_partitions = estimate_num_partitions(
        spark, workload.metrics["n_vectors"] * _ROWS_PER_VECTOR
    )
    with_sizes = (
        side.join(F.broadcast(grid_sizes), "branch", "left")
        for side in (queries, corpus)
    )
    tiled = assign_tiles(*with_sizes, ("id", "id"), F.col("n_left"), F.col("n_right"))
    without_sizes = (
        side.toDF(*side.columns).drop("n_left", "n_right") for side in tiled
    )
    left, right = (
        side.repartition(n_partitions, *tile_key).groupBy(*tile_key)
        for side in without_sizes
    )

    def match_tile(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        return cosine_top_k_in_cells(query_table, corpus_table, k)

    matches = left.cogroup(right).applyInArrow(
        match_tile, "query_id bigint, id array<bigint>, cosine array<double>"
    )
    return matches.repartition(n_partitions, "query_id").select(
        "query_id", F.inline(F.arrays_zip("id", "cosine"))
    )


def _limit_duplicate_vectors(vectors: DataFrame, n: int) -> tuple[DataFrame, int]:
    """Return the rows with the `n` smallest ids per distinct vector, and their count. Only hashes are ranked."""
    hashed = vectors.withColumn("digest", F.xxhash64("vector"))
    is_cutoff = F.col("place") == n
    top_n = save(
        top_k_per_group(hashed.drop("vector"), ["digest"], ["id"], n),
        n_full=F.count_if(is_cutoff),
    )
    if not top_n.metrics["n_full"]:
        return vectors, top_n.n_rows
    cutoffs = top_n.rows.filter(is_cutoff).selectExpr("digest", "id AS last_id")
    can_broadcast = top_n.metrics["n_full"] <= MAX_BROADCAST_GROUPS
    with_cutoffs = adaptive_skew_join(
        hashed, F.broadcast(cutoffs) if can_broadcast else cutoffs, "digest", "left"
    )
    capped = with_cutoffs.filter("coalesce(id <= last_id, true)").select("id", "vector")
    return capped if can_broadcast else materialize(capped), top_n.n_rows


def approximate_neighbours(
    vectors: DataFrame, k: int, n_probes: int | None = None
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per vector, excluding itself, with exact cosine similarities.

    The N vectors are clustered into cells of about sqrt(N) vectors, capped at `VECTORS_PER_CELL` on average, and each
    vector searches its `n_probes` nearest cells. By default `n_probes` grows with the logarithm of the cell count, so
    the cost is O(N log N). Among identical vectors only the `k + 1` smallest ids can be returned as neighbours, so a
    large group of duplicates does not skew its cell. The input is read several times, so it should be materialized.
    """
    vectors = vectors.select("id", "vector")
    candidates, n_candidates = _limit_duplicate_vectors(vectors, k + 1)
    if not n_candidates:
        return _top_k_matches(
            create_local_df(vectors.sparkSession, [], _MATCHES_SCHEMA), k
        )
    n_cells = max(math.ceil(math.sqrt(n_candidates)), n_candidates // VECTORS_PER_CELL)
    tree = CellTree.learn(candidates, n_cells)
    probes = tree.nearest_cell_lists(vectors, n_probes or n_cells.bit_length() + 1)
    # In a single-level tree all cells are siblings, so use one branch per cell to avoid sending them all to one task.
    n_siblings = tree.levels[-1][1] if len(tree.levels) > 1 else 1
    matches = _match_within_branches(probes, tree.members, n_siblings, k + 1)
    return _top_k_matches(matches.filter("query_id <> id"), k)
