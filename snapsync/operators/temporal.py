"""SCD Type 2 validity intervals and point-in-time (as-of) joins.

Inputs have one row per key and snapshot, so each window partition is bounded by the number of snapshot dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsync.operators.joins import adaptive_skew_join


def build_scd2_versions(
    snapshots: DataFrame, key_cols: Sequence[str], payload_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive equal payloads into versions with `valid_from` and exclusive `valid_to` (null if open)."""
    window = Window.partitionBy(*key_cols).orderBy("valid_from")
    payload = F.struct(*payload_cols)
    dated_df = snapshots.select(
        *key_cols, *payload_cols, F.col("snapshot_date").alias("valid_from")
    )
    versions_df = dated_df.withColumn(
        "_opens", ~F.equal_null(payload, F.lag(payload).over(window))
    ).filter("_opens")
    return versions_df.drop("_opens").withColumn(
        "valid_to", F.lead("valid_from").over(window)
    )


def as_of_join(
    events: DataFrame,
    snapshots: DataFrame,
    key_cols: Sequence[str],
    payload_cols: Sequence[str],
    at: str,
) -> DataFrame:
    """Join each event to its key's snapshot row as of column `at` (`in_force`) and its most recent row (`latest`).

    Both are structs of `snapshot_date` and the payload columns, or null if there is no matching row. A snapshot is
    effective from the start of its date.
    """
    history = F.sort_array(
        F.collect_list(F.struct("snapshot_date", *payload_cols)), asc=False
    )
    joined_df = adaptive_skew_join(
        events,
        snapshots.groupBy(*key_cols).agg(history.alias("_newest_first")),
        key_cols,
        "left",
    )
    candidates = F.filter(
        "_newest_first", lambda row: row["snapshot_date"] <= F.to_date(at)
    )
    return joined_df.withColumns(
        {"in_force": F.get(candidates, 0), "latest": F.get("_newest_first", 0)}
    ).drop("_newest_first")
