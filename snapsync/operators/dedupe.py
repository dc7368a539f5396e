"""Deduplicate rows by key and select the top k rows per group.

Spark executes a filter on `row_number` as a per-group limit before and after the shuffle, so even for a heavily
skewed key, each task shuffles at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group sorted by `order_by`, with a 1-based rank in `rank_column`."""
    ranked = df.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
    )
    return ranked.filter(f"{rank_column} <= {k}")


def dedupe_keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row that sorts first by `order_by`."""
    return top_k_per_group(df, key, order_by, 1, "_place").drop("_place")


def dedupe_keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `order_by` values. Nulls sort lowest."""
    return dedupe_keep_first(df, key, [F.desc(name) for name in order_by])


def dedupe_keep_last_with_aggregates(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `dedupe_keep_last`, but also compute `aggregates` over all rows of each key in the same shuffle."""
    other_columns = [
        name for name in df.columns if name not in (*key, *order_by, *aggregates)
    ]
    last_row = F.max(F.struct(*order_by, *other_columns)).alias("_winner")
    grouped = df.groupBy(*key).agg(
        last_row, *(value.alias(name) for name, value in aggregates.items())
    )
    return grouped.select(*key, "_winner.*", *aggregates)
