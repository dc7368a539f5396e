"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each record is assigned to the shard with the highest score, computed from a hash of the shard number and record key.
Scores are independent across shards, so adding, removing or reweighting a shard only moves rows to or from that shard.
The implementation uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil, isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsync.llm.frames import materialize_lookup, text_column, unique_column_name
from snapsync.sources.filesystem import escape_glob

ROWS_PER_SLICE = 50_000

_FRACTION_BITS = 52


def equal_shards(n_shards: int) -> dict[int, float]:
    """Return equal weights for `n_shards` shards, numbered from 0."""
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_hash(key: str, weights: Mapping[int, float]) -> Column:
    """Return each row's shard number. Keys are distributed across shards in proportion to the shard weights.

    Keys are hashed as strings, so the column type does not matter. Equal keys map to the same shard, as do all nulls.
    Ties are broken by the highest shard number.
    """
    if not weights or not all(
        isfinite(weight) and weight > 0 for weight in weights.values()
    ):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    structs = (
        f"struct({int(number)} AS number, {float(weight)!r}D AS weight)"
        for number, weight in weights.items()
    )

    def score_shard(shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(shard["number"], text_column(key)), 64 - _FRACTION_BITS
        )
        uniform = (hash_bits + 0.5) / (1 << _FRACTION_BITS)
        return F.struct(
            (-shard["weight"] / F.ln(uniform)).alias("score"),
            shard["number"].alias("number"),
        )

    return F.array_max(
        F.transform(F.expr(f"array({', '.join(structs)})"), score_shard)
    )["number"]


def plan_rebalance(
    rows: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    *,
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows that move when the shards or their weights change, with `from_shard` and `to_shard` added."""
    shard_columns = {
        "from_shard": rendezvous_hash(key, old_weights),
        "to_shard": rendezvous_hash(key, new_weights),
    }
    return rows.withColumns(shard_columns).filter("from_shard <> to_shard")


def assign_shards(
    rows: DataFrame,
    weights: Mapping[int, float],
    *,
    key: str = "doc_id",
    id_column: str | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based index within the shard, ordered by a hash of `id_column`.

    `id_column` defaults to `key`; set it when many rows share a key. Only these two columns are inspected, so any text
    passes through unchanged. Duplicate rows get adjacent slots, and empty input returns no rows.

    To avoid sorting a whole shard in one task, each shard is split into slices by that hash. A scan of the keys counts
    the rows per slice, and the rows are then shuffled once. The input is read more than once and must be deterministic.
    """
    id_hash = F.shiftrightunsigned(F.xxhash64(text_column(id_column or key)), 32)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_share = max(weights.values(), default=1) / (sum(weights.values()) or 1)
    sharded = rows.withColumn(
        shard_col := unique_column_name(rows, "new_shard"),
        rendezvous_hash(key, weights),
    )
    (max_shard_rows,) = sharded.groupBy(shard_col).count().agg(F.max("count")).first()
    n_slices = max(
        ceil((max_shard_rows or 1) / rows_per_slice), ceil(2 * n_partitions * max_share)
    )
    slice_col = unique_column_name(rows, "slice")
    offset_col = unique_column_name(rows, "offset")
    sliced = sharded.withColumn(slice_col, F.shiftright(id_hash * n_slices, 32))
    start = F.sum("count").over(
        Window.partitionBy(shard_col).orderBy(slice_col)
    ) - F.col("count")
    offsets = materialize_lookup(
        sliced.groupBy(shard_col, slice_col)
        .count()
        .select(shard_col, slice_col, start.alias(offset_col))
    ).rows
    row_no = F.row_number().over(
        Window.partitionBy(shard_col, slice_col).orderBy(
            id_hash, text_column(id_column or key)
        )
    )
    slot = F.col(offset_col) + row_no - 1
    assigned = sliced.join(offsets, [shard_col, slice_col]).withColumns(
        {"shard": F.col(shard_col), "slot": slot}
    )
    return assigned.drop(shard_col, slice_col, offset_col)


def write_shards(
    rows: DataFrame,
    path: str,
    weights: Mapping[int, float],
    *,
    key: str = "doc_id",
    id_column: str | None = None,
) -> DataFrame:
    """Write the output of `assign_shards` to a new directory as Parquet partitioned by `shard`, and read it back."""
    sharded = assign_shards(rows, weights, key=key, id_column=id_column)
    sharded.write.parquet(path, partitionBy="shard")
    return rows.sparkSession.read.schema(sharded.schema).parquet(escape_glob(path))
