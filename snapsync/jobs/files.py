"""Jobs that land, route and parse feed files, and export chunks for bulk loading."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.film import CREDITS, TABLES, TITLES
from snapsync.operators.clean import normalize_nulls
from snapsync.operators.merge import fingerprint_rows
from snapsync.sources.archive import Archive
from snapsync.sources.chunks import (
    CHUNK_ROWS,
    read_chunk_lines,
    read_chunks,
    write_chunks,
)
from snapsync.sources.delivery import on_date
from snapsync.sources.landing import (
    FILE_KEY,
    DumpFiles,
    scan_landing,
    strip_trailing_cr,
    write_landing,
)
from snapsync.sources.store import Store
from snapsync.sources.tsv import (
    UNLOADABLE_STATUSES,
    classify_lines,
    compare_headers,
    read_snapshot,
    route_files,
    split_lines,
)
from snapsync.spec import TableSpec

log = logging.getLogger(__name__)


def _read_feed_lines(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> DataFrame:
    """Read the archived feed lines for the given tables, or for all files if no tables are given."""
    lines = Archive(spark, data_dir).table("feed_lines")
    return (
        lines.filter(F.col("file_name").isin([spec.file_name for spec in specs]))
        if specs
        else lines
    )


def _land_and_scan(lines: DataFrame) -> DataFrame:
    return scan_landing(lines.sparkSession, write_landing(lines))


def _export_latest_snapshot(
    archive: Archive, spec: TableSpec, store: Store, chunk_rows: int
) -> str:
    latest_snapshot = archive.lines(spec).filter(on_date(archive.last_date(spec)))
    folder = store.new_folder(f"{spec.name}_chunks")
    write_chunks(
        fingerprint_rows(normalize_nulls(latest_snapshot, spec.columns), spec),
        spec,
        folder,
        chunk_rows,
    )
    log.info("wrote the chunks of %s to %s", spec.name, folder)
    return folder


def land_gzip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decompress gzip files into a splittable table, preserving each line's source file and line number.

    The table is upserted by file key, so landing a file again replaces all of its lines.
    """
    lines = _land_and_scan(_read_feed_lines(spark, data_dir))
    landed_table = (
        Store(spark, output).table("landed_lines").create(lines.schema, FILE_KEY)
    )
    landed_table.upsert(lines)
    return DumpFiles.from_copy(landed_table.read()).lines().drop("header")


def route_feed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a load plan that maps each landed file to its target table, and log files that cannot be loaded.

    Run this before a sync to catch renamed dumps and missing key columns while the files can still be redelivered.
    The plan is written to `load_plan`, with one row per file.
    """
    files = DumpFiles.unpack(_land_and_scan(_read_feed_lines(spark, data_dir))).files()
    plan = (
        Store(spark, output)
        .table("load_plan")
        .replace(route_files(files, TABLES), FILE_KEY)
    )
    for status, n_files in (
        plan.filter(F.col("status").isin(*UNLOADABLE_STATUSES))
        .groupBy("status")
        .count()
        .collect()
    ):
        log.error("%d file(s) cannot be loaded: %s", n_files, status)
    return plan


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each title file as strings using its own header, skipping empty lines and lines with too many fields.

    This runs only the reader, for inspecting a raw delivery. There is no type inference or quote handling, and
    duplicate rows and rows with missing keys are returned with their line numbers.
    """
    parsed = read_snapshot(
        DumpFiles.unpack(_land_and_scan(_read_feed_lines(spark, data_dir, TITLES))),
        TITLES,
    )
    return parsed.filter("skip_reason IS NULL").select(
        "snapshot_date", "folder", "line_no", *TITLES.columns
    )


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the columns of each credit file to the declared schema, leaving values unchanged.

    Publishers may reorder, add or drop columns. Undeclared columns are dropped and missing columns are set to null.
    """
    parsed = split_lines(
        DumpFiles.from_table(_read_feed_lines(spark, data_dir, CREDITS)), CREDITS
    )
    return parsed.filter("skip_reason IS NULL").select(
        "snapshot_date", "folder", "line_no", *CREDITS.columns
    )


def skip_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadable data lines, flagging those with too few fields, which are padded with nulls on load.

    This is the complement of the skipped lines in `bad_line_report`.
    """
    lines = classify_lines(
        DumpFiles.from_table(_read_feed_lines(spark, data_dir, *TABLES)), TABLES
    )
    return lines.filter("NOT skipped").selectExpr(
        *FILE_KEY, "line_no", "n_cells < n_expected AS padded", "line_text"
    )


def bad_line_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine empty lines, repeated headers and lines with the wrong field count for review.

    Each row has the line's location, its actual and expected field counts, and whether it is skipped or still
    loaded.
    """
    lines = classify_lines(
        DumpFiles.from_table(_read_feed_lines(spark, data_dir, *TABLES)), TABLES
    )
    return (
        Store(spark, output)
        .table("quarantine/bad_lines")
        .replace(lines.dropna(subset="problem"))
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, missing and reordered columns in each delivered file relative to its declared schema.

    Loads silently tolerate all three, so use this report to detect schema drift. Files whose header matches the
    schema exactly are omitted.
    """
    files = (
        _read_feed_lines(spark, data_dir, *TABLES)
        .groupBy(*FILE_KEY)
        .agg(
            strip_trailing_cr(F.min_by("line_text", "line_id")).alias("header"),
            F.expr("count(*) - 1 AS n_lines"),
        )
    )
    return compare_headers(files, TABLES)


def export_hashed_tsv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Export the latest title snapshot as TSV chunks for bulk loading, and return the count of each distinct line.

    Every row, valid or not, is exported with its hex fingerprint as a prefix so the target database can run its own
    hash-based change detection. Each file has at most `chunk_rows` lines.
    """
    folder = _export_latest_snapshot(
        Archive(spark, data_dir), TITLES, Store(spark, output), chunk_rows
    )
    return (
        read_chunk_lines(spark, folder)
        .groupBy("line_text")
        .agg(F.count("*").alias("n_copies"))
    )


def load_staging(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Export the latest credit snapshot to chunk files and load them into a staging table with no primary key.

    This is the load-side counterpart of `export_hashed_tsv`. Fingerprints are read from the files, not recomputed.
    The chunk format does not distinguish nulls from empty strings, so staged values are never null.
    """
    store = Store(spark, output)
    folder = _export_latest_snapshot(
        Archive(spark, data_dir), CREDITS, store, chunk_rows
    )
    return store.table(f"{CREDITS.name}_staging").replace(
        read_chunks(spark, folder, CREDITS)
    )
