"""Joins that preserve parallelism when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.scratch import save
from snapsync.session import estimate_num_partitions

TILE_COLUMNS = ("_left_tile", "_right_tile")
TILE_ROWS = 4096
SLICE_ROWS = 50_000


def adaptive_skew_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split hot keys.

    Spark splits a skewed join only if both inputs come straight from a shuffle. A dimension that was just grouped
    by the join key needs no further shuffle, which silently disables skew handling, as does grouping by that key
    afterwards. Adding a hash of the key to the join keys forces dedicated shuffles. A dimension that Spark
    estimates to be small is still broadcast, but the facts never are.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.expr(f"hash(CAST(`{join_keys[0]}` AS STRING))")
    facts = facts.withColumn("_spread", key_hash)
    dimension = dimension.withColumn("_spread", key_hash)
    if how != "inner":
        return facts.join(dimension, [*join_keys, "_spread"], how).drop("_spread")
    # Skewed facts compress so well that Spark mistakes them for the smaller side. A left join cannot broadcast them.
    joined = facts.join(
        dimension.withColumn("_matched", key_hash), [*join_keys, "_spread"], "left"
    )
    return joined.filter("_matched <=> _spread").drop("_spread", "_matched")


def sliced_join(
    facts: DataFrame, dimension: DataFrame, on: str, n_facts: int
) -> DataFrame:
    """Left join about `n_facts` distinct rows, using salting to bound task size regardless of input size or skew.

    AQE detects skew by compressed size, so it can send millions of narrow rows with the same key to a single sort.
    This join counts rows per key instead and salts only the hot keys. The facts are read twice.
    """
    n_slices = F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias("_n_slices")
    hot_keys = F.broadcast(
        save(facts.groupBy(on).agg(n_slices).filter("_n_slices > 1")).rows
    )
    n_partitions = estimate_num_partitions(facts.sparkSession, n_facts)
    n_salts = F.nvl("_n_slices", F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(hot_keys, on, "left").withColumn("_slice", salt).drop("_n_slices")
        )
        return salted.repartition(n_partitions, on, "_slice")

    row_salt = F.pmod(F.xxhash64(*facts.columns), n_salts)
    all_salts = F.sequence(F.lit(0), n_salts - 1)
    left = salt_and_repartition(facts, row_salt.cast("int"))
    right = salt_and_repartition(dimension, F.explode(all_salts))
    return left.join(right.hint("merge"), [on, "_slice"], "left").drop("_slice")


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    row_ids: tuple[str, str],
    n_left: Column,
    n_right: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add `TILE_COLUMNS` for an `n_left` by `n_right` grid, so each left/right row pair shares exactly one tile."""

    def tile_side(
        df: DataFrame,
        row_id: str,
        tile_col: str,
        n_tiles: Column,
        other_col: str,
        n_other: Column,
    ) -> DataFrame:
        other_tiles = F.explode(F.sequence(F.lit(0), n_other - 1))
        return df.withColumn(tile_col, F.pmod(F.hash(row_id), n_tiles)).withColumn(
            other_col, other_tiles
        )

    return (
        tile_side(left, row_ids[0], TILE_COLUMNS[0], n_left, TILE_COLUMNS[1], n_right),
        tile_side(right, row_ids[1], TILE_COLUMNS[1], n_right, TILE_COLUMNS[0], n_left),
    )


def tile_groups(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    row_ids: tuple[str, str],
    tile_rows: int = TILE_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Split each key's rows into tiles of about `tile_rows` rows per side. Keys that fit one tile are not replicated.

    Both inputs are read more than once.
    """
    tagged_keys = left.select(*on, F.lit(True).alias("is_left")).union(
        right.select(*on, F.lit(False))
    )
    hot_keys = save(
        tagged_keys.groupBy(*on)
        .agg(
            F.expr(f"CAST(ceil(count_if(is_left) / {tile_rows}) AS INT) AS _n_left"),
            F.expr(
                f"CAST(ceil(count_if(NOT is_left) / {tile_rows}) AS INT) AS _n_right"
            ),
        )
        .filter("least(_n_left, _n_right) > 0 AND greatest(_n_left, _n_right) > 1")
    )
    if not hot_keys.n_rows:
        single_tile = dict.fromkeys(TILE_COLUMNS, F.lit(0))
        return left.withColumns(single_tile), right.withColumns(single_tile)
    left, right = (
        adaptive_skew_join(side, hot_keys.rows, on, "left") for side in (left, right)
    )
    tiled = assign_tiles(
        left, right, row_ids, F.nvl("_n_left", F.lit(1)), F.nvl("_n_right", F.lit(1))
    )
    return tiled[0].drop("_n_left", "_n_right"), tiled[1].drop("_n_left", "_n_right")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    row_ids: tuple[str, str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join that distributes the output of each hot key across many tasks.

    AQE measures a join's input size, so it misses keys with few input bytes but a very high fan-out.
    """
    left, right = tile_groups(left, right, on, row_ids, tile_rows)
    return left.join(right.hint("merge"), [*on, *TILE_COLUMNS]).drop(*TILE_COLUMNS)
