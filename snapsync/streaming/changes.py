"""Streaming change data capture: a change log, and an SCD Type 2 history that handles late-arriving rows.

State is kept in stored tables instead of Spark's state store. Rows can be arbitrarily late, so state could never
expire, and a stateful function would process all rows of a hot key in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsync.operators.clean import clean_rows
from snapsync.operators.dedupe import dedupe_keep_last
from snapsync.operators.joins import adaptive_skew_join
from snapsync.operators.merge import CHANGE_CLASS, fingerprint_rows
from snapsync.operators.sequences import (
    SEQUENCE,
    SLICE,
    sequences_to_row_numbers,
    slice_by_range,
    with_lag,
)
from snapsync.operators.temporal import build_scd2_versions
from snapsync.scratch import materialize
from snapsync.sources.archive import ARRIVAL_ORDER, archive_schema
from snapsync.sources.store import Store
from snapsync.spec import ROW_HASH, TableSpec
from snapsync.streaming.runner import run_available_now, for_each_batch


def detect_incremental_changes(
    df: DataFrame, state_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return new and changed rows, continuing from each key's `last_hash` and `last_no` in `state_df`."""
    key = spec.key
    ordered_df = slice_by_range(fingerprint_rows(df, spec), [*key, *ARRIVAL_ORDER])
    joined_df = adaptive_skew_join(
        with_lag(ordered_df, key, SEQUENCE, ROW_HASH, "previous_hash"),
        state_df,
        key,
        "left",
    )
    changes_df = joined_df.filter(
        f"{ROW_HASH} IS DISTINCT FROM coalesce(previous_hash, last_hash)"
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(*key, SLICE).orderBy(SEQUENCE)
    )
    numbered_df = sequences_to_row_numbers(
        materialize(changes_df.withColumn(SEQUENCE, slice_row_number)), key
    )
    versioned_df = numbered_df.withColumn(
        "change_no", F.expr("int(row_no + coalesce(last_no, 0))")
    )
    return versioned_df.withColumn(
        CHANGE_CLASS, F.expr("if(change_no = 1, 'new', 'changed')")
    )


def changes_stream(stream: DataFrame, store: Store, spec: TableSpec) -> DataFrame:
    """Append each new or changed row to a change log exactly once, and return the log.

    A state table holds the latest change per key and is updated incrementally from the log before each micro-batch.
    """
    schema = f"{archive_schema(spec)}, {ROW_HASH} bigint, {CHANGE_CLASS} string, change_no int"
    change_log = store.table(f"{spec.name}_changes").create(schema, ["line_id"])
    state_table = store.table(f"{spec.name}_last_change")
    state_table.create(f"{spec.ddl(spec.key)}, last_hash bigint, last_no int", spec.key)
    state_aggs = F.max_by(ROW_HASH, "change_no").alias("last_hash"), F.max(
        "change_no"
    ).alias("last_no")

    def append_changes(batch_df: DataFrame, batch_id: str) -> None:
        if change_log.has_applied(batch_id):
            return
        new_changes_df = change_log.read(
            since=state_table.head.notes.get("log_version", 0)
        )
        state_table.upsert(
            new_changes_df.groupBy(*spec.key).agg(*state_aggs),
            log_version=change_log.version,
        )
        change_log.merge_small_parts()
        change_log.append(
            detect_incremental_changes(
                batch_df,
                state_table.lookup(["last_hash", "last_no"], keys=batch_df),
                spec,
            ),
            batch_id,
        )

    run_available_now(
        for_each_batch(clean_rows(stream, spec), append_changes),
        store,
        f"{spec.name}_changes",
    )
    return change_log.read()


def history_stream(stream: DataFrame, store: Store, spec: TableSpec) -> DataFrame:
    """Maintain and return an SCD Type 2 history by snapshot date, regardless of arrival order.

    A late row can split a version at a date that previously showed no change, so every snapshot's row is kept in an
    observations table. Each micro-batch then rebuilds the versions of the affected keys only.
    """
    key = list(spec.key)
    snapshot_key = [*spec.key, "snapshot_date"]
    observations = store.table(f"{spec.name}_observations").create(
        archive_schema(spec), ["line_id"]
    )
    history = store.table(f"{spec.name}_versions").create(
        f"{spec.ddl()}, valid_from date, valid_to date", key
    )

    def update_history(batch_df: DataFrame, batch_id: str) -> None:
        if history.has_applied(batch_id):
            return
        if not observations.has_applied(batch_id):
            observations.merge_small_parts()
            observations.append(
                dedupe_keep_last(batch_df, snapshot_key, ["line_id"]), batch_id
            )
        affected_df = observations.read_matching(batch_df, key)
        history.upsert(
            build_scd2_versions(
                dedupe_keep_last(affected_df, snapshot_key, ["line_id"]),
                key,
                spec.payload,
            ),
            batch_id,
        )

    run_available_now(
        for_each_batch(clean_rows(stream, spec), update_history),
        store,
        f"{spec.name}_versions",
    )
    return history.read().withColumn("is_current", F.isnull("valid_to"))
