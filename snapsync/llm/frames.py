"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsync.operators.sequences import SEQUENCE, SLICE, slice_by_range
from snapsync.scratch import MaterializedResult, save

MAX_BROADCAST_ROWS = 250_000


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_column(name: str) -> Column:
    """Cast a text column to string, since an all-null column may have NullType."""
    return column(name).cast("string")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def materialize_lookup(df: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize a narrow lookup table for a join. Small tables get a broadcast hint; larger ones are shuffled."""
    result = save(df, **metrics)
    return (
        replace(result, rows=F.broadcast(result.rows))
        if result.n_rows <= MAX_BROADCAST_ROWS
        else result
    )


def assign_weighted_blocks(
    df: DataFrame, order_by: Sequence[str], weight: Column, capacity: int
) -> DataFrame:
    """Assign sorted rows a `block` id so that each block's total weight, excluding its last row, is below `capacity`.

    The running total is computed within each range slice, then offset using one summary row per slice.
    """
    sliced_df = slice_by_range(df.withColumn("_weight", weight), order_by)
    totals_df = sliced_df.groupBy(SLICE).agg(F.sum("_weight").alias("_total"))
    offsets_df = totals_df.select(
        SLICE,
        (F.sum("_total").over(Window.orderBy(SLICE)) - F.col("_total")).alias(
            "_before"
        ),
    )
    running_total = F.sum("_weight").over(Window.partitionBy(SLICE).orderBy(SEQUENCE))
    block_id = F.expr(f"(_before + _through - _weight) DIV {capacity}")
    return (
        sliced_df.join(offsets_df, SLICE)
        .withColumn("_through", running_total)
        .select(*df.columns, block_id.alias("block"))
    )


def with_edited_text(
    docs: DataFrame, edited: Column, text: str, length: str | None
) -> DataFrame:
    """Replace the text with `edited` where that is not null, and update the `length` column if present."""
    updates = {text: F.coalesce(edited, column(text))}
    if length in docs.columns:
        updates[length] = F.coalesce(F.length(edited), column(length))
    return docs.withColumns(updates)
