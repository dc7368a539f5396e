"""Replay archived rows in their original arrival order to backfill a streaming job."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from snapsync.scratch import new_scratch_path
from snapsync.session import run_concurrently
from snapsync.sources.archive import ARRIVAL_ORDER, Archive, archive_schema
from snapsync.sources.filesystem import FileSystem, escape_glob
from snapsync.sources.landing import (
    FILE_KEY,
    delivery_folder,
    list_landed_dates,
    write_landing,
)
from snapsync.sources.store import Store
from snapsync.spec import TableSpec
from snapsync.streaming.tables import FILES_PER_BATCH

MIN_BATCHES = 4
MIN_ROWS_PER_FILE = 100_000
MAX_ROWS_PER_FILE = 5_000_000


def _check_archive_unchanged(fs: FileSystem, staging_dir: str) -> None:
    """Raise if the archive's row count, which is part of the staging directory name, changed during the backfill."""
    if not fs.exists(staging_dir):
        raise ValueError(
            "the archive has changed since this backfill began; use a new store"
        )


def read_arrival_stream(
    spark: SparkSession, input_dir: str, spec: TableSpec, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory using the archive schema."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(archive_schema(spec)).parquet(escape_glob(input_dir))


class ReplaySource:
    """Stages an archived table as files split by arrival time, and moves them incrementally into a stream's input.

    The staging and input directories are under `home`, which defaults to a scratch path. If `home` already contains
    an input directory, the replay resumes from it.
    """

    def __init__(
        self,
        archive: Archive,
        spec: TableSpec,
        min_batches: int = MIN_BATCHES,
        home: str | None = None,
    ) -> None:
        spark, df = archive.spark, archive.lines(spec)
        home = home or new_scratch_path(spark, "replay")
        self._files = FileSystem(spark, home)

        # Read at most one file per core, so that micro-batch size is bounded by cluster size rather than table size.
        n_rows = df.count()
        n_cores = spark.sparkContext.defaultParallelism
        files_per_batch = min(n_rows // (min_batches * MIN_ROWS_PER_FILE) or 1, n_cores)
        self._waiting_folder = f"{home}/waiting-{n_rows}"
        self._folder = f"{home}/inbox"
        if not self._files.exists(self._folder):
            n_files = max(
                files_per_batch * min_batches, math.ceil(n_rows / MAX_ROWS_PER_FILE)
            )
            df.repartitionByRange(n_files, *ARRIVAL_ORDER).write.parquet(
                self._waiting_folder
            )
            self._files.make_folder(self._folder)
        _check_archive_unchanged(self._files, self._waiting_folder)
        delivered = self._files.names(self._folder)
        self._names = sorted(
            delivered + self._files.names(self._waiting_folder),
            key=lambda name: (len(name), name),
        )
        self._n_delivered = len(delivered)
        self._first_millis = time.time_ns() // 1_000_000
        self.stream = read_arrival_stream(spark, self._folder, spec, files_per_batch)

    def deliver(self, fraction: float) -> None:
        """Move files until the input holds `fraction` of them. The file source reads in modification time order."""
        n_target = math.ceil(len(self._names) * fraction)
        for index, name in enumerate(
            self._names[self._n_delivered : n_target], start=self._n_delivered
        ):
            self._files.move(f"{self._waiting_folder}/{name}", f"{self._folder}/{name}")
            self._files.set_modified(
                f"{self._folder}/{name}", self._first_millis + index
            )
        self._n_delivered = max(n_target, self._n_delivered)


def replay(
    archive: Archive,
    tables: Sequence[TableSpec],
    store: Store,
    run_job: Callable[..., DataFrame],
    n_runs: int = 2,
) -> DataFrame:
    """Replay the tables in increments, calling `run_job` with their streams after each, and return its last result.

    The files are kept in the store with the checkpoint that references them, so an interrupted backfill can resume.
    """
    replay_dir = f"{store.root}/replay"
    sources = run_concurrently(
        store.spark,
        lambda spec: ReplaySource(archive, spec, home=f"{replay_dir}/{spec.name}"),
        tables,
    )

    def run_increment(run_number: int) -> DataFrame:
        for source in sources:
            source.deliver(run_number / n_runs)
        return run_job(*(source.stream for source in sources))

    for run_number in range(1, n_runs):
        run_increment(run_number)
    return run_increment(n_runs)


def replay_landing(
    lines_df: DataFrame, store: Store, run_job: Callable[[str, int], None]
) -> None:
    """Replay lines as gzipped landing files: first the latest delivery, which consumers need soonest, then the rest.

    After each increment, `run_job` is called with the landing directory and the number of files per micro-batch.
    """
    spark = lines_df.sparkSession
    staging_dir = f"{store.root}/replay/waiting-{lines_df.count()}"
    landing_dir = f"{store.root}/replay/landing"
    fs = FileSystem(spark, landing_dir)
    if not fs.exists(landing_dir):
        write_landing(lines_df, staging_dir)
        fs.make_folder(landing_dir)
    _check_archive_unchanged(fs, staging_dir)
    files_per_batch = min(
        lines_df.select(*FILE_KEY).distinct().count() // 2 + 1, FILES_PER_BATCH
    )
    dates = list_landed_dates(spark, staging_dir)
    for increment_dates in (dates[-1:], dates[:-1]):
        for day in increment_dates:
            fs.move(
                delivery_folder(staging_dir, day), delivery_folder(landing_dir, day)
            )
        run_job(landing_dir, files_per_batch)
