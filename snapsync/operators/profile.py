"""Snapshot profiling: missing values, distinct and frequent values, key churn and checksums."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsync.functions.cells import NULL_MARKER, blank_to_null

COLUMN_KEY = ("table_name", "snapshot_date", "column_name")

# 2^14 HyperLogLog registers: a standard error of 0.8% in 8 KB.
_SKETCH_BITS = 14
# A frequent-items sketch of this size has a count error of at most 0.03% of its input size.
_MAX_TRACKED_ITEMS = 10_000


def unpivot_to_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` into one row per cell: `snapshot_date`, `column_name` and `cell`."""
    return df.unpivot("snapshot_date", list(columns), "column_name", "cell")


def profile_cells(cells: DataFrame) -> DataFrame:
    """Profile each `COLUMN_KEY`: missing values by type, and the distinct count, length range and mode of the rest."""
    value_counts = cells.groupBy(*COLUMN_KEY, "cell").agg(F.count("*").alias("n"))
    flagged = value_counts.withColumns(
        {"value": blank_to_null("cell"), "is_marker": F.col("cell") == NULL_MARKER}
    )
    return flagged.groupBy(*COLUMN_KEY).agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(if(cell IS NULL, n, 0)) AS n_null"),
        F.expr("sum(if(is_marker, n, 0)) AS n_marker"),
        F.expr("sum(if(cell = '', n, 0)) AS n_empty"),
        F.expr("count(value) AS n_distinct"),
        F.expr("min(length(value)) AS min_chars"),
        F.expr("max(length(value)) AS max_chars"),
        F.expr("min_by(value, struct(value IS NULL, -n, value)) AS top_value"),
    )


def sketch_cells(cells: DataFrame) -> DataFrame:
    """Compute the count (`n_values`) and a mergeable HyperLogLog `sketch` of the non-blank values per `COLUMN_KEY`."""
    value = blank_to_null("cell")
    return cells.groupBy(*COLUMN_KEY).agg(
        F.count(value).alias("n_values"),
        F.hll_sketch_agg(value, _SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate per-snapshot (`distinct_now`) and cumulative (`distinct_so_far`) distinct counts from sketches alone."""
    cumulative_window = Window.partitionBy("table_name", "column_name").orderBy(
        "snapshot_date"
    )
    return sketches.select(
        *COLUMN_KEY,
        "n_values",
        F.hll_sketch_estimate("sketch").alias("distinct_now"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_so_far"
        ),
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return each `value` whose `n_estimated` count is at least `min_share` of the column's `n_total` non-blank values.

    Runs in a single pass with fixed memory; only sketches are shuffled.
    """
    k = math.ceil(1 / min_share)
    summary = (
        df.select(blank_to_null(column).alias("value"))
        .dropna()
        .selectExpr(
            "count(*) AS n_total",
            f"approx_top_k(value, {k}, {max(k, _MAX_TRACKED_ITEMS)}) AS top",
        )
    )
    top_values = summary.select(
        F.inline("top").alias("value", "n_estimated"), "n_total"
    )
    return top_values.filter(F.col("n_estimated") >= F.col("n_total") * min_share)


def compute_key_churn(keys: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the total (`n_keys`), new, returning, newly missing and stale keys for each snapshot in `calendar`.

    `keys` has `table_name`, `snapshot_date` and `row_key`. Keys that appear on the same dates are counted
    together, so only the first aggregation is large.
    """
    dates_by_key = keys.groupBy("table_name", "row_key").agg(
        F.sort_array(F.collect_set("snapshot_date")).alias("seen")
    )
    presence_patterns = dates_by_key.groupBy("table_name", "seen").agg(
        F.count("*").alias("n")
    )
    states = presence_patterns.join(F.broadcast(calendar), "table_name").selectExpr(
        "table_name",
        "snapshot_date",
        "n",
        "array_contains(seen, snapshot_date) AS present",
        "coalesce(array_contains(seen, previous_date), false) AS was_present",
        "seen[0] < snapshot_date AS known",
    )
    conditions = {
        "n_keys": "present",
        "n_new": "present AND NOT known",
        "n_returned": "present AND known AND NOT was_present",
        "n_missing": "was_present AND NOT present",
        "n_stale": "known AND NOT present",
        "n_previous": "was_present",
    }
    with_all_dates = states.unionByName(
        calendar.drop("previous_date"), allowMissingColumns=True
    )
    return with_all_dates.groupBy("table_name", "snapshot_date").agg(
        *(
            F.expr(f"sum(if({condition}, n, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )


def compare_checksums(
    stored: DataFrame, source: DataFrame, bucket_columns: Sequence[str]
) -> DataFrame:
    """Compare both sides' row counts and XOR checksums of `row_hash` per bucket, setting `in_sync` where they match."""
    combined = stored.select(
        *bucket_columns, F.col("row_hash").alias("stored")
    ).unionByName(
        source.select(*bucket_columns, F.col("row_hash").alias("source")),
        allowMissingColumns=True,
    )
    checksums = combined.groupBy(*bucket_columns).agg(
        F.expr("count(stored) AS n_stored"),
        F.expr("count(source) AS n_source"),
        F.expr("coalesce(bit_xor(stored), 0) AS stored_checksum"),
        F.expr("coalesce(bit_xor(source), 0) AS source_checksum"),
    )
    return checksums.withColumn(
        "in_sync", F.expr("n_stored = n_source AND stored_checksum = source_checksum")
    )
