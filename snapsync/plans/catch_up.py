"""Scheduled incremental sync for feeds with late-arriving or corrected rows.

Each target table has a *positions* table holding a high-water mark per key: the greatest (`snapshot_date`, `line_id`)
seen. An incoming row applies only if it is past that position, so stale data never overwrites newer data, and only
changed rows are written to the target. The positions table also stores each key's content hash, so a run does not
need to read the target. It joins the positions in a single shuffle and writes them once, along with the changed values
that are then upserted into the target.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsync.operators.clean import normalize_blanks
from snapsync.operators.dedupe import dedupe_keep_last
from snapsync.operators.merge import (
    IS_WRITTEN,
    detect_changes,
    fingerprint_rows,
    with_cells_hash,
    with_match_key,
)
from snapsync.plans.dimensions import ListTables
from snapsync.plans.table_sync import Quarantine, stored_schema
from snapsync.scratch import materialize, scratch_scope
from snapsync.session import create_local_df, run_concurrently, started_together, tuned
from snapsync.sources.delivery import as_snapshot
from snapsync.sources.store import Store
from snapsync.spec import CELLS_HASH, FeedSpec, TableSpec

RUNS_TABLE = "catch_up_runs"

# At or above this ratio of new rows to stored keys, a run skips key filtering and rewrites the whole positions table.
BULK_LOAD_THRESHOLD = 0.25

# A run's rows are clustered in a small part of the archive, which still needs enough partitions to use every core.
SPLITS_PER_CORE = 4

_POSITION_COLUMNS = ["snapshot_date", "line_no", "n_outdated"]
_GUARD_COLUMNS = [CELLS_HASH, "n_writes"]
_RUNS_SCHEMA = "run_date date, table_name string, n_processed bigint, n_outdated bigint, n_written bigint"
_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def _landed_after(watermark_micros: int | None) -> Column:
    if watermark_micros is None:
        return F.lit(True)
    return F.expr(
        f"landed_at IS NULL OR landed_at > TIMESTAMP_NTZ '{_EPOCH + watermark_micros * _MICROSECOND}'"
    )


def _materialize_late_rows(df: DataFrame, synced_through: str) -> DataFrame:
    """Return `df` with its late-arriving rows materialized, to avoid rescanning the past snapshots they span."""
    is_late = F.col("snapshot_date") <= F.lit(synced_through).cast("date")
    return df.filter(F.isnull("snapshot_date") | ~is_late).unionByName(
        materialize(df.filter(is_late))
    )


class CatchUpTable:
    """An incremental table that tracks `n_writes` and `written_on` per row, and a position and `n_outdated` per key."""

    def __init__(self, store: Store, spec: TableSpec) -> None:
        self.spec = spec
        self.quarantine = Quarantine(store, spec)
        schema = stored_schema(
            spec, f"{CELLS_HASH} bigint, n_writes int, written_on date"
        )
        self.table = store.table(spec.name).create(schema, spec.identity)
        self._rest = [name for name in spec.columns if name not in spec.identity]
        self.positions = store.table(f"positions/{spec.name}")
        if not self.positions.version:
            position_defaults = (
                "date(NULL) AS snapshot_date",
                "bigint(NULL) AS line_no",
                "0L AS n_outdated",
            )
            schema = self._settled(
                self.table.read().selectExpr("*", *position_defaults)
            ).schema
            head = self.table.head
            self.positions.create(
                schema,
                spec.identity,
                table_version=None if head.parts else head.version,
            )

    def _settled(self, df: DataFrame) -> DataFrame:
        """Project key, position and guard columns onto the positions schema, with no pending change."""
        no_change = (
            F.lit(None)
            .cast(self.table.read().select(*self._rest, CELLS_HASH).schema)
            .alias("change")
        )
        return df.select(
            *self.spec.identity,
            *_POSITION_COLUMNS,
            *_GUARD_COLUMNS,
            F.lit(False).alias("is_written"),
            no_change,
        )

    def _copy_guards(self) -> None:
        """Refresh content hashes and write counts from the target table if it was written after the positions."""
        if self.positions.head.notes.get("table_version") != (
            version := self.table.version
        ):
            joined_df = self.positions.lookup(_POSITION_COLUMNS).join(
                self.table.lookup(_GUARD_COLUMNS), list(self.spec.identity), "full"
            )
            self.positions.rewrite(self._settled(joined_df), table_version=version)

    def merge(self, landed_df: DataFrame, run_date: date) -> tuple[int, int, int]:
        """Merge rows that landed since the last run and return the new, outdated and written row counts.

        The positions table holds the checkpoint and commits last, so an interrupted run is safe to retry.
        """
        checkpoint = self.positions.head.notes
        n_keys = sum(part.n_rows for part in self.positions.head.parts)
        is_new = _landed_after(checkpoint.get("landed_through"))
        # Only rows dated before the latest processed snapshot can be outdated.
        is_older = F.col("snapshot_date") < F.lit(
            checkpoint.get("newest_snapshot")
        ).cast("date")
        may_be_late = (
            is_older if checkpoint.get("newest_snapshot") else F.lit(n_keys > 0)
        )
        new_date = F.when(is_new, F.col("snapshot_date"))
        count_exprs = F.count_if(~is_new), F.count_if(is_new)
        stats_df = landed_df.agg(
            *count_exprs,
            F.max("landed_at").cast("timestamp_ntz"),
            F.min(new_date),
            F.max(new_date),
        )
        n_earlier, n_new, max_landed_at, min_date, max_date = stats_df.first()
        n_merged = checkpoint.get("n_merged", 0)
        if n_earlier > n_merged:
            raise ValueError(
                f"{n_earlier - n_merged} unseen rows of {self.spec.name} claim to precede the last run"
            )
        if not n_new:
            return 0, 0, 0
        next_checkpoint = {
            "landed_through": max_landed_at
            and (max_landed_at - _EPOCH) // _MICROSECOND,
            "n_merged": n_merged + n_new,
        }
        is_bulk = n_new >= BULK_LOAD_THRESHOLD * n_keys
        # Parquet row group pruning works on dates, but not on TIMESTAMP_NTZ.
        in_date_range = F.isnull("snapshot_date") | F.col("snapshot_date").between(
            min_date, max_date
        )
        new_df = landed_df.filter(is_new).filter(in_date_range)
        spark = landed_df.sparkSession
        with scratch_scope(spark):
            if min_date and str(min_date) <= checkpoint.get("newest_snapshot", ""):
                new_df = _materialize_late_rows(new_df, checkpoint["newest_snapshot"])
            snapshot = as_snapshot(new_df, self.spec, "line_id", ["snapshot_date"])
            validate = partial(self.quarantine.screen, batch=f"{n_merged:020d}")
            with started_together(spark, validate, [snapshot]) as [validation_future]:
                self._copy_guards()
                positions_df = self._arrivals(
                    self.quarantine.sound_rows(snapshot), may_be_late, is_bulk
                )
                metric_exprs = {
                    "n_outdated": F.sum("n_late"),
                    "newest": F.max("snapshot_date").cast("string"),
                }
                staged_positions, metrics = self.positions.stage(
                    positions_df, **metric_exprs
                )
            validation_future.result()
            n_written = self._write_changes(
                self.positions.read_staged(staged_positions), run_date
            )
        if is_bulk or checkpoint.get("newest_snapshot"):
            next_checkpoint["newest_snapshot"] = max(
                checkpoint.get("newest_snapshot", ""), metrics["newest"] or ""
            )
        commit = (
            self.positions.commit_rewrite if is_bulk else self.positions.commit_upsert
        )
        commit(staged_positions, table_version=self.table.version, **next_checkpoint)
        return n_new, metrics["n_outdated"] or 0, n_written

    def _arrivals(
        self, valid_df: DataFrame, may_be_late: Column, all_keys: bool
    ) -> DataFrame:
        """Compute updated positions for the incoming keys, or for `all_keys`, with `change` set where `is_written`."""
        spec = self.spec
        key_cols = list(self.spec.identity)
        normalized_df = normalize_blanks(
            valid_df.select(*spec.columns, "snapshot_date", "line_no"),
            spec.text_columns,
        )
        keyed_df = with_match_key(normalized_df, spec)
        latest_df = with_cells_hash(
            dedupe_keep_last(
                keyed_df, key_cols, ["snapshot_date", "line_no", *self._rest]
            ),
            spec,
        )
        stored_df = self.positions.lookup(
            [*_POSITION_COLUMNS, *_GUARD_COLUMNS], None if all_keys else keyed_df
        ).selectExpr(
            *key_cols,
            "struct(snapshot_date, line_no) AS position",
            "n_outdated",
            *_GUARD_COLUMNS,
        )
        late_by_date = (
            keyed_df.filter(may_be_late)
            .dropna(subset="snapshot_date")
            .groupBy(*key_cols, "snapshot_date")
        )
        cumulative_count = F.sum("n_lines").over(
            Window.partitionBy(*key_cols).orderBy("snapshot_date")
        )
        cumulative_df = late_by_date.agg(F.count("*").alias("n_lines")).withColumn(
            "n_lines", cumulative_count
        )
        late_counts_df = cumulative_df.groupBy(*key_cols).agg(
            F.expr("sort_array(collect_list(snapshot_date)) AS older_dates"),
            F.expr("sort_array(collect_list(n_lines)) AS n_through"),
        )

        incoming_df = latest_df.join(late_counts_df.hint("merge"), key_cols, "left")
        diff_df = detect_changes(
            incoming_df,
            stored_df,
            key_cols,
            [CELLS_HASH],
            "full" if all_keys else "left",
        )
        is_newer = "coalesce(struct(snapshot_date, line_no) > stored_position, true)"
        is_written = F.expr(f"{CELLS_HASH} IS NOT NULL AND {IS_WRITTEN} AND {is_newer}")
        # A higher-order function over the dates would disable codegen for this step, which runs for every key.
        stored_date = "stored_position.snapshot_date"
        date_index = f"array_position(sort_array(array_append(older_dates, {stored_date})), {stored_date})"
        n_late = F.expr(f"coalesce(get(n_through, int({date_index}) - 2), 0)")
        position = F.expr("greatest(struct(snapshot_date, line_no), stored_position)")
        return diff_df.select(
            *key_cols,
            position["snapshot_date"].alias("snapshot_date"),
            position["line_no"].alias("line_no"),
            n_late.alias("n_late"),
            (n_late + F.nvl("stored_n_outdated", F.lit(0))).alias("n_outdated"),
            F.when(is_written, F.col(CELLS_HASH))
            .otherwise(F.col(f"stored_{CELLS_HASH}"))
            .alias(CELLS_HASH),
            (F.nvl("stored_n_writes", F.lit(0)) + is_written.cast("int")).alias(
                "n_writes"
            ),
            is_written.alias("is_written"),
            F.when(is_written, F.struct(*self._rest, CELLS_HASH)).alias("change"),
        )

    def _write_changes(self, positions_df: DataFrame, run_date: date) -> int:
        changes_df = positions_df.filter("is_written").select(
            *self.spec.identity, "change.*", "n_writes"
        )
        return self.table.upsert(
            fingerprint_rows(changes_df, self.spec).withColumn(
                "written_on", F.lit(run_date)
            )
        )

    def read(self) -> DataFrame:
        """Return stored rows with `n_outdated`, the per-key count of rows arriving in a run after a newer-dated row."""
        outdated_df = self.positions.lookup(["n_outdated"]).filter("n_outdated > 0")
        return (
            self.table.read()
            .join(outdated_df, list(self.spec.identity), "left")
            .fillna(0, "n_outdated")
        )


def catch_up(
    store: Store,
    feed: FeedSpec,
    landed_by_table: Mapping[str, DataFrame],
    run_date: date,
) -> None:
    """Run one incremental sync over each table's archived rows, using `landed_at` as the watermark.

    Invalid rows are quarantined once, dimensions and bridges are extended, and `catch_up_runs` gets a row per table.
    A row whose `landed_at` is backdated behind the watermark fails the sync instead of being silently lost.
    """

    def sync_table(spec: TableSpec) -> tuple:
        table = CatchUpTable(store, spec)
        counts = table.merge(landed_by_table[spec.name], run_date)
        for list_spec in (
            list_spec for list_spec in feed.lists if list_spec.table == spec
        ):
            ListTables(store, list_spec).create().catch_up(table.table, run_date)
        return run_date, spec.name, *counts

    min_partitions = SPLITS_PER_CORE * store.spark.sparkContext.defaultParallelism
    with tuned(store.spark, "spark.sql.files.minPartitionNum", min_partitions):
        results = run_concurrently(
            store.spark,
            sync_table,
            [spec for spec in feed.tables if spec.name in landed_by_table],
        )
    store.table(RUNS_TABLE).create(_RUNS_SCHEMA).append(
        create_local_df(store.spark, results, _RUNS_SCHEMA).coalesce(1)
    )
