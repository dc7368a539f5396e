"""Upsert multiple daily batches into a keyed table in a single pass instead of one merge per batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsync.operators.clean import clean_rows
from snapsync.operators.dedupe import dedupe_keep_last, dedupe_keep_last_with_aggregates
from snapsync.operators.merge import (
    filter_changed_rows,
    fingerprint_rows,
    filter_newer_rows,
    with_match_key,
)
from snapsync.plans.table_sync import stored_schema
from snapsync.sources.store import Store, StoredTable
from snapsync.spec import ROW_HASH, TableSpec

_TRACKING_COLUMNS = (ROW_HASH, "inserted_on", "written_on", "n_writes")


def _upsert_daily_latest(
    store: Store,
    spec: TableSpec,
    df: DataFrame,
    date_col: str,
    order_cols: Sequence[str],
) -> StoredTable:
    """Upsert the latest row per key and date, unless the stored row is at least as recent."""
    daily_key_cols = [*spec.identity, date_col]
    columns = dict.fromkeys([*spec.identity, *spec.columns, date_col, *order_cols])
    latest_df = dedupe_keep_last(
        with_match_key(clean_rows(df, spec).dropna(subset=date_col), spec).select(
            *columns
        ),
        daily_key_cols,
        order_cols,
    )
    daily_table = store.table(f"{spec.name}_by_day").create(
        latest_df.schema, daily_key_cols
    )
    daily_table.upsert(
        filter_newer_rows(
            latest_df, daily_table.lookup(order_cols), daily_key_cols, order_cols
        )
    )
    return daily_table


def upsert_batches(
    store: Store,
    spec: TableSpec,
    df: DataFrame,
    date_col: str,
    order_cols: Sequence[str],
) -> StoredTable:
    """Upsert new and changed rows, detected by hash, as if each date in `date_col` were applied sequentially.

    Each batch is deduplicated by key, keeping the row with the greatest `order_cols`. The table also tracks
    `inserted_on`, `written_on` and `n_writes`. Rows may arrive late for any date: the latest row per key and date is
    persisted, and affected keys are recomputed from that history. Incremental calls therefore produce the same table
    as a single call over all rows.
    """
    key_cols = list(spec.identity)
    schema = stored_schema(spec, "inserted_on date, written_on date, n_writes bigint")
    table = store.table(spec.name).create(schema, key_cols)
    daily_table = _upsert_daily_latest(store, spec, df, date_col, order_cols)
    if table.head.parts and "daily_version" not in table.head.notes:
        raise ValueError(
            f"{spec.name} was stored without its daily winners; load it again into a new store"
        )

    affected_df = daily_table.read(since=table.head.notes.get("daily_version", 0))
    history_df = fingerprint_rows(
        daily_table.read().join(affected_df, key_cols, "left_semi"), spec
    )
    previous_hash = F.lag(ROW_HASH).over(
        Window.partitionBy(*key_cols).orderBy(date_col)
    )
    last_writes_df = dedupe_keep_last_with_aggregates(
        history_df.withColumn(
            "written_on",
            F.when(~F.equal_null(ROW_HASH, previous_hash), F.col(date_col)),
        ),
        key_cols,
        ["written_on"],
        inserted_on=F.min("written_on"),
        n_writes=F.count("written_on"),
    )
    table.upsert(
        filter_changed_rows(
            last_writes_df, table.lookup(_TRACKING_COLUMNS), key_cols, _TRACKING_COLUMNS
        ),
        daily_version=daily_table.version,
    )
    return table
