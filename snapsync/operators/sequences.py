"""Row numbers and lag values for groups that are too large for one task.

A plain window sorts a whole group in one task. Here a group is split into consecutive *slices*; the window runs
within each slice, and a second window over one summary row per slice propagates the result across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsync.scratch import materialize

SLICE = "_slice"
SEQUENCE = "_sequence"
OFFSET = "_offset"

_NUMBERS_PER_SLICE = 1 << 16


def slice_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition into sorted, evenly sized slices, adding `SLICE` and a `SEQUENCE` that is consecutive per slice.

    The result is materialized, because Spark would sample different range boundaries on each recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {SLICE: F.spark_partition_id(), SEQUENCE: F.monotonically_increasing_id()}
        )
    )


def slice_by_number(df: DataFrame, number_column: str) -> DataFrame:
    """Derive `SLICE` from a non-negative int column that is unique per group, bounding both slice count and size."""
    return materialize(
        df.withColumn(SLICE, F.expr(f"`{number_column}` DIV {_NUMBERS_PER_SLICE}"))
    )


def compute_slice_offsets(
    df: DataFrame,
    group_by: Sequence[str],
    slice_columns: Sequence[str] = (SLICE,),
    **aggregates: Column,
) -> DataFrame:
    """Compute, per group and slice, `group_size` and the `OFFSET` from `SEQUENCE` to the row number in the group."""
    summary = df.groupBy(*group_by, *slice_columns).agg(
        F.count("*").alias("_size"),
        F.min(SEQUENCE).alias("_start"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )
    group_window = Window.partitionBy(*group_by)
    cumulative_size = F.sum("_size").over(group_window.orderBy(*slice_columns))
    return summary.withColumns(
        {
            OFFSET: cumulative_size - F.expr("_size + _start - 1"),
            "group_size": F.sum("_size").over(group_window),
        }
    ).drop("_size", "_start")


def sequences_to_row_numbers(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Replace `SLICE` and `SEQUENCE` with `row_no` (1-based within each group) and `group_size`."""
    with_offsets = df.join(compute_slice_offsets(df, group_by), [*group_by, SLICE])
    return with_offsets.withColumn("row_no", F.expr(f"{SEQUENCE} + {OFFSET}")).drop(
        SLICE, SEQUENCE, OFFSET
    )


def add_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `row_no` (1-based, ascending by `order_by` within each non-null group) and `group_size`."""
    if not group_by:
        return add_row_numbers(
            df.withColumn("_all", F.lit(0)), ["_all"], order_by
        ).drop("_all")
    return sequences_to_row_numbers(
        slice_by_range(df, [*group_by, *order_by]), group_by
    )


def with_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column`: the previous row's `value_column` within each non-null group, or null for its first row.

    The input needs a `SLICE` column that is non-decreasing in `order_by`. It is read twice.
    """
    value_struct = F.struct(F.col(value_column).alias("value"))
    previous_slice_values = (
        df.groupBy(*group_by, SLICE)
        .agg(F.max_by(value_struct, order_by).alias("_carried"))
        .withColumn(
            "_carried",
            F.lag("_carried").over(Window.partitionBy(*group_by).orderBy(SLICE)),
        )
        .dropna(subset="_carried")
    )
    lag_within_slice = F.lag(value_struct).over(
        Window.partitionBy(*group_by, SLICE).orderBy(order_by)
    )
    return (
        df.join(previous_slice_values, [*group_by, SLICE], "left")
        .withColumn(output_column, F.coalesce(lag_within_slice, "_carried")["value"])
        .drop("_carried")
    )
