"""Exact top-k search over binary codes by Hamming distance.

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task builds a multi-index
for one shard and expands the search radius for one query block; the per-shard top-k results are then merged. To avoid
skew, the corpus is limited to the k rows per code that could be returned, and query codes are deduplicated.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsync.llm.frames import column
from snapsync.llm.multi_index import MultiIndex
from snapsync.operators.joins import TILE_COLUMNS, assign_tiles, adaptive_skew_join
from snapsync.scratch import materialize, save

SHARD_ROWS = 1 << 20
QUERY_BLOCK_ROWS = 1 << 16

_MIN_QUERIES_PER_TASK = 128


def binary_quantize(vector: Column | str, n_bits: int) -> Column:
    """Quantize a vector to one bit per element: 1 if positive, otherwise 0 (including null and NaN).

    Return null if the vector is null or its length is not `n_bits`.
    """
    bits = F.transform(
        vector, lambda x: F.when((x > 0) & ~F.isnan(x), "1").otherwise("0")
    )
    nibbles = F.regexp_extract_all(F.array_join(bits, ""), F.lit("...."), 0)
    hex_digits = F.transform(nibbles, lambda nibble: F.conv(nibble, 2, 16))
    return F.when(F.size(vector) == n_bits, F.unhex(F.array_join(hex_digits, "")))


def _codes_to_matrix(codes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)


def _top_k_per_code(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top `k` rows per `code`, ranked in `place`. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("code").orderBy(*order_by))
    return df.withColumn("place", rank).filter(f"place <= {k}")


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    *,
    n_bits: int,
    k: int = 10,
    id_column: str = "vec_id",
    code: str = "code",
    shard_rows: int = SHARD_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the `k` nearest corpus rows per query as `query_id`, `place` (1-based rank), `neighbour_id`, `distance`.

    Ties are broken by ascending id, nulls last. A query that is in the corpus matches itself. On both sides, rows whose
    binary `code` is null or not `n_bits` long are ignored, and duplicate rows count separately. A corpus of fewer than
    `k` rows is returned in full, and the result is empty if either input is. `shard_rows` and `query_block_rows` do not
    affect the result.
    """
    if k < 1 or n_bits < 8 or n_bits % 8:
        raise ValueError("k must be positive, and codes a whole number of bytes long")

    def select_valid_codes(df: DataFrame) -> DataFrame:
        codes_df = df.select(column(id_column).alias("id"), column(code).alias("code"))
        return codes_df.filter(F.bit_length("code") == n_bits)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        distances = indices = np.empty((0, 0), np.int64)
        shard = shard.sort_by("id")
        if len(block) and len(shard):
            distances, indices = MultiIndex(_codes_to_matrix(shard["code"])).search(
                _codes_to_matrix(block["code"]), k
            )
        query_codes = block["code"].take(
            np.repeat(np.arange(len(indices)), indices.shape[1])
        )
        return pa.table(
            {
                "code": query_codes,
                "id": shard["id"].take(indices.ravel()),
                "distance": distances.ravel(),
            }
        )

    id_order = F.asc_nulls_last("id")
    valid_queries_df = materialize(select_valid_codes(queries))
    corpus_codes = save(
        _top_k_per_code(select_valid_codes(corpus), k, id_order)
        .withColumn("draw", F.xxhash64("code", "place"))
        .drop("place")
    )
    distinct_queries = save(valid_queries_df.select("code").distinct())
    n_shards = max(1, ceil(corpus_codes.n_rows / shard_rows))
    cores_per_shard = corpus.sparkSession.sparkContext.defaultParallelism // n_shards
    n_parallel_blocks = min(
        cores_per_shard, distinct_queries.n_rows // _MIN_QUERIES_PER_TASK
    )
    n_blocks = max(
        1, ceil(distinct_queries.n_rows / query_block_rows), n_parallel_blocks
    )
    blocks_df, shards_df = assign_tiles(
        distinct_queries.rows,
        corpus_codes.rows,
        ("code", "draw"),
        F.lit(n_blocks),
        F.lit(n_shards),
    )
    schema = f"code binary, id {corpus_codes.rows.schema['id'].dataType.simpleString()}, distance bigint"
    candidates_df = (
        blocks_df.groupBy(*TILE_COLUMNS)
        .cogroup(shards_df.groupBy(*TILE_COLUMNS))
        .applyInArrow(search_shard, schema)
    )
    neighbour = F.expr("struct(place, id AS neighbour_id, int(distance) AS distance)")
    neighbours_df = (
        _top_k_per_code(candidates_df, k, "distance", id_order)
        .groupBy("code")
        .agg(F.collect_list(neighbour).alias("neighbours"))
    )
    return adaptive_skew_join(valid_queries_df, neighbours_df, "code").select(
        F.col("id").alias("query_id"), F.inline("neighbours")
    )
