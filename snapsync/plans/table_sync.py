"""Sync a table from a snapshot: validate, deduplicate to the last row per key, fingerprint and upsert the changes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.operators.clean import align_columns
from snapsync.operators.constraints import first_violation, sound_rows
from snapsync.operators.dedupe import dedupe_keep_last
from snapsync.operators.merge import (
    CHANGE_CLASS,
    IS_WRITTEN,
    detect_changes,
    fingerprint_rows,
    with_match_key,
)
from snapsync.plans.ledger import LoadReport, now
from snapsync.session import started_together
from snapsync.sources.delivery import LINE_ORDER
from snapsync.sources.store import Layout, Part, Store
from snapsync.spec import MATCH_KEY, ROW_HASH, TableSpec


def stored_schema(spec: TableSpec, extra_ddl: str) -> str:
    """Return the DDL schema for fingerprinted rows of `spec`, followed by the columns in `extra_ddl`."""
    match_key_ddl = f", {MATCH_KEY} string" if spec.folded_key else ""
    return f"{spec.ddl()}{match_key_ddl}, {ROW_HASH} bigint, {extra_ddl}"


def snapshot_checksum() -> Column:
    """Return an aggregate expression for a string checksum that changes when a line is added, removed or modified."""
    return F.expr(
        "concat_ws(':', count(*), hex(bit_xor(xxhash64(folder, line_no, line_text))))"
    )


class Quarantine:
    """Stores a table's malformed or invalid snapshot lines, with their source location and rejection reason."""

    SCHEMA = "snapshot_date date, folder string, line_no bigint, reason string, line_text string"

    def __init__(self, store: Store, spec: TableSpec) -> None:
        self.table = store.table(f"quarantine/{spec.name}").create(self.SCHEMA)
        self.spec = spec

    def sound_rows(self, snapshot: DataFrame) -> DataFrame:
        return sound_rows(snapshot.filter("skip_reason IS NULL"), self.spec)

    def _stage_rejects(
        self, snapshot: DataFrame, **metrics: Column
    ) -> tuple[Part, dict[str, Any]]:
        validated_df = snapshot.withColumn(
            "reason", F.coalesce("skip_reason", first_violation(self.spec))
        )
        is_rejected = F.isnotnull("reason")
        if not metrics:
            # Rows are counted before filtering, so Spark would otherwise compute `line_text` for valid rows too.
            validated_df = validated_df.withColumn(
                "line_text", F.when(is_rejected, F.col("line_text"))
            )
        return self.table.stage(validated_df, keep=is_rejected, **metrics)

    def stage(self, snapshot: DataFrame) -> tuple[Part, dict[str, Any]]:
        """Stage rejected rows, uncommitted, and compute `n_read`, `n_invalid`, `first_invalid_line` and `checksum`."""
        part, metrics = self._stage_rejects(
            snapshot,
            n_read=F.count("*"),
            first_invalid_line=F.expr("min(if(reason IS NULL, NULL, line_no))"),
            checksum=snapshot_checksum(),
        )
        return part, {**metrics, "n_invalid": part.n_rows}

    def screen(self, snapshot: DataFrame, batch: str) -> DataFrame:
        """Commit invalid rows to the quarantine immediately and return the valid rows."""
        self.table.commit_append(self._stage_rejects(snapshot)[0], batch)
        return self.sound_rows(snapshot)

    def forget(self, files: DataFrame) -> None:
        """Delete the quarantined lines of `files`, identified by `snapshot_date` and `folder`, before reprocessing."""
        quarantined_df = self.table.read()
        join_keys = ["snapshot_date", "folder"]
        if not quarantined_df.join(files, join_keys, "left_semi").isEmpty():
            self.table.rewrite(quarantined_df.join(files, join_keys, "left_anti"))


@dataclass(frozen=True)
class PreparedLoad:
    """A load that is staged but not yet committed. `changes` is None if the snapshot was refused."""

    batch: str
    checksum: str
    report: LoadReport
    rejects: Part
    changes: Part | None = None


class SyncedTable:
    """A stored table synced from snapshots. Each row also has a `row_hash` and `written_on`, its last write date."""

    def __init__(self, store: Store, spec: TableSpec) -> None:
        self.spec = spec
        self.table = store.table(spec.name)
        self.quarantine = Quarantine(store, spec)
        self._declaration = (
            stored_schema(spec, "written_on date"),
            spec.identity,
            Layout(sort_by=spec.lookups),
        )

    def create(self) -> SyncedTable:
        self.table.create(*self._declaration, build=now().isoformat())
        return self

    def reset(self, as_of_date: date | None = None) -> SyncedTable:
        """Truncate and start a new build. If the table was loaded, snapshots before `as_of_date` no longer apply."""
        was_loaded = self.table.version and self.table.head.last_batch
        first_date = as_of_date.isoformat() if as_of_date and was_loaded else ""
        self.table.reset(
            *self._declaration, build=now().isoformat(), first_date=first_date
        )
        return self

    @property
    def build(self) -> str:
        """Timestamp of the table's creation or last reset. Downstream copies need a full reload when it changes."""
        return self.table.head.notes.get("build", "")

    @property
    def merged(self) -> dict[str, str | None]:
        """Checksums of merged snapshots by date; None where an earlier date was merged afterwards."""
        return self.table.head.notes.get("merged", {})

    @property
    def refused(self) -> dict[str, str]:
        """Checksums, by date, of the snapshots refused by strict loads in this build."""
        return self.quarantine.table.head.notes.get("refused", {}).get(self.build, {})

    @property
    def n_stored(self) -> int:
        return self.table.head.notes.get("n_stored", 0)

    def load(
        self, snapshot: DataFrame, snapshot_date: date, strict: bool = False
    ) -> LoadReport:
        """Merge a snapshot into the table. If `strict`, refuse the whole snapshot when any row is invalid."""
        return self.commit(self.prepare(snapshot, snapshot_date, strict))

    def prepare(
        self, snapshot: DataFrame, snapshot_date: date, strict: bool = False
    ) -> PreparedLoad:
        """Run all of a load's Spark jobs without committing. Validation runs first if `strict`, else concurrently."""
        name = self.spec.name
        batch = snapshot_date.isoformat()
        started_at = now()
        dated_df = snapshot.withColumn("snapshot_date", F.lit(snapshot_date))
        with started_together(self.table.spark, self.quarantine.stage, [dated_df]) as (
            validation_future,
        ):
            is_refused = strict and validation_future.result()[0].n_rows > 0
            changes, merge_counts = (
                (None, {})
                if is_refused
                else self._stage_changes(snapshot, snapshot_date)
            )
            rejects, metrics = validation_future.result()
        checksum = metrics.pop("checksum")
        if is_refused:
            refused_report = LoadReport(
                name, "refused", started_at, n_stored=self.n_stored, **metrics
            )
            return PreparedLoad(batch, checksum, refused_report, rejects)
        metrics["n_superseded"] = (
            metrics["n_read"] - metrics["n_invalid"] - sum(merge_counts.values())
        )
        metrics["n_stored"] = self.n_stored + merge_counts["n_inserted"]
        report = LoadReport(name, "loaded", started_at, **metrics, **merge_counts)
        return PreparedLoad(batch, checksum, report, rejects, changes)

    def _stage_changes(
        self, snapshot: DataFrame, snapshot_date: date
    ) -> tuple[Part, dict[str, int]]:
        """Stage new and changed rows, reading only keys and row hashes from the stored table."""
        spec = self.spec
        valid_df = with_match_key(
            self.quarantine.sound_rows(snapshot).select(*spec.columns, *LINE_ORDER),
            spec,
        )
        latest_df = fingerprint_rows(
            dedupe_keep_last(valid_df, spec.identity, LINE_ORDER), spec
        )
        diff_df = detect_changes(
            latest_df, self.table.lookup([ROW_HASH]), spec.identity
        )
        return self.table.stage(
            diff_df.withColumn("written_on", F.lit(snapshot_date)),
            keep=F.expr(IS_WRITTEN),
            n_inserted=F.expr(f"count_if({CHANGE_CLASS} = 'new')"),
            n_updated=F.expr(f"count_if({CHANGE_CLASS} = 'changed')"),
            n_unchanged=F.expr(f"count_if({CHANGE_CLASS} = 'unchanged')"),
        )

    def commit(self, load: PreparedLoad) -> LoadReport:
        """Commit a prepared load. The quarantine batch commits first; a retry after a crash replaces it."""
        if load.changes is None:
            refused = {self.build: self.refused | {load.batch: load.checksum}}
            self.quarantine.table.commit_append(
                load.rejects, load.batch, refused=refused
            )
            return load.report
        merged = {
            day: checksum if day < load.batch else None
            for day, checksum in self.merged.items()
        }
        merged[load.batch] = load.checksum
        self.quarantine.table.commit_append(load.rejects, load.batch)
        self.table.commit_upsert(
            load.changes, load.batch, n_stored=load.report.n_stored, merged=merged
        )
        return load.report

    def migrate(self) -> bool:
        """Migrate the table to the current schema and return whether it was rewritten. The key must be unchanged.

        New columns are filled with nulls and all row hashes are recomputed. Otherwise, the next sync would treat
        every row as changed.
        """
        schema, key_cols, _ = self._declaration
        if not self.table.version or self.table.is_declared_as(schema, key_cols):
            return False
        if tuple(self.table.head.key) != key_cols:
            raise ValueError(
                f"the key of {self.spec.name} has changed; rebuild the table instead"
            )
        aligned_df = align_columns(self.table.read(), self.spec, keep=["written_on"])
        migrated_df = fingerprint_rows(with_match_key(aligned_df, self.spec), self.spec)
        self.table.rewrite(
            migrated_df.select(*migrated_df.drop("written_on").columns, "written_on")
        )
        return True
