"""A store's audit ledger: one row per run for each table that was loaded, refused, skipped or failed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from snapsync.operators.dedupe import dedupe_keep_last
from snapsync.session import create_local_df
from snapsync.sources.store import Store

_LEDGER_TABLE = "sync_ledger"

_SCHEMA = """
    snapshot_date date, run_mode string, table_name string, status string, started_at timestamp,
    finished_at timestamp, n_read bigint, n_invalid bigint, first_invalid_line bigint, n_superseded bigint,
    n_inserted bigint, n_updated bigint, n_unchanged bigint, n_stored bigint, error string,
    elapsed_seconds double, rows_per_second double"""


def now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class LoadReport:
    """Load status and metrics for one table in one run. `status` is `loaded`, `refused`, `skipped` or `failed`."""

    table_name: str
    status: str
    started_at: datetime
    finished_at: datetime = field(default_factory=now)
    n_read: int = 0
    n_invalid: int = 0
    first_invalid_line: int | None = None
    n_superseded: int = 0
    n_inserted: int = 0
    n_updated: int = 0
    n_unchanged: int = 0
    n_stored: int | None = None
    error: str | None = None


def record_run(
    store: Store, snapshot_date: date, run_mode: str, reports: Sequence[LoadReport]
) -> None:
    """Append a run's reports to the ledger, with their elapsed time and throughput."""

    def to_row(report: LoadReport) -> tuple:
        seconds = (report.finished_at - report.started_at).total_seconds()
        return (
            snapshot_date,
            run_mode,
            *astuple(report),
            seconds,
            report.n_read / seconds if seconds else None,
        )

    reports_df = create_local_df(store.spark, map(to_row, reports), _SCHEMA)
    store.table(_LEDGER_TABLE).create(_SCHEMA).append(reports_df.coalesce(1))


def read_ledger(store: Store) -> DataFrame:
    return store.table(_LEDGER_TABLE).create(_SCHEMA).read()


def get_latest_attempts(store: Store) -> DataFrame:
    """Return the latest `loaded` or `refused` ledger row for each table and snapshot date."""
    attempts_df = read_ledger(store).filter("status IN ('loaded', 'refused')")
    return dedupe_keep_last(
        attempts_df, ["table_name", "snapshot_date"], ["started_at"]
    )
