"""Streaming upserts into keyed tables, from row streams and from files in a landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.operators.clean import clean_rows
from snapsync.operators.dedupe import dedupe_keep_last
from snapsync.operators.merge import (
    filter_changed_rows,
    fingerprint_rows,
    filter_newer_rows,
    with_cells_hash,
    with_match_key,
)
from snapsync.plans.dimensions import ListTables
from snapsync.plans.table_sync import Quarantine, stored_schema
from snapsync.session import run_concurrently
from snapsync.sources.archive import ARRIVAL_ORDER
from snapsync.sources.delivery import LINE_ORDER
from snapsync.sources.filesystem import escape_glob
from snapsync.sources.landing import DumpFiles, scan_landing, resolve_source_files
from snapsync.sources.store import Store, StoredTable
from snapsync.sources.tsv import get_delivery_dates, read_snapshot
from snapsync.spec import CELLS_HASH, ROW_HASH, ListSpec, TableSpec
from snapsync.streaming.runner import run_available_now, for_each_batch

FILES_PER_BATCH = 1000

_POSITION_COLUMNS = ("snapshot_date", *LINE_ORDER)
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def upsert_arrivals(table: StoredTable, spec: TableSpec, batch_df: DataFrame) -> int:
    """Upsert the last-arriving row per key if it is new or changed, and return the number of rows written.

    Only the batch's keys and their hashes are read from the target table. `cells_hash` is also compared because the
    row fingerprint alone would miss a separator that moved between cells.
    """
    keyed_df = with_match_key(clean_rows(batch_df, spec), spec)
    latest_df = with_cells_hash(
        fingerprint_rows(
            dedupe_keep_last(keyed_df, spec.identity, ARRIVAL_ORDER), spec
        ),
        spec,
    )
    hash_columns = (ROW_HASH, CELLS_HASH)
    return table.upsert(
        filter_changed_rows(
            latest_df,
            table.lookup(hash_columns, keys=keyed_df),
            spec.identity,
            hash_columns,
        )
    )


def upsert_stream(stream: DataFrame, store: Store, spec: TableSpec) -> DataFrame:
    """Upsert a stream into the target table and return the table. Conflicts resolve by arrival order, not event time."""
    schema = stored_schema(spec, f"{CELLS_HASH} bigint, landed_at timestamp_ntz")
    table = store.table(spec.name).create(schema, spec.identity)
    run_available_now(
        for_each_batch(
            stream, lambda batch_df, _: upsert_arrivals(table, spec, batch_df)
        ),
        store,
        spec.name,
    )
    return table.read()


def normalize_stream(
    stream: DataFrame,
    store: Store,
    spec: ListSpec,
    initial_dimension_df: DataFrame | None = None,
) -> DataFrame:
    """Normalize a list column into dimension and bridge tables on each micro-batch, and return the resulting pairs."""
    tables = ListTables(store, spec)
    tables.dimension.create(initial_dimension_df)
    tables.create()
    run_available_now(
        for_each_batch(
            clean_rows(stream, spec.table), lambda batch_df, _: tables.extend(batch_df)
        ),
        store,
        spec.bridge,
    )
    return tables.read()


def _upsert_if_newer(table: StoredTable, spec: TableSpec, batch_df: DataFrame) -> None:
    """Upsert the latest row per key unless the stored row comes from a later snapshot, folder or line."""
    key = spec.identity
    keyed_df = with_match_key(batch_df.select(*spec.columns, *_POSITION_COLUMNS), spec)
    newer_df = filter_newer_rows(
        dedupe_keep_last(keyed_df, key, _POSITION_COLUMNS),
        table.lookup(_POSITION_COLUMNS, keys=keyed_df),
        key,
        _POSITION_COLUMNS,
    )
    table.upsert(fingerprint_rows(newer_df, spec))


def watch_landing(
    landing_dir: str,
    store: Store,
    specs: Sequence[TableSpec],
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Incrementally upsert new files from a landing folder into their tables. Files may arrive out of order.

    Each row records its position in the feed, so a late file never overwrites newer data. The stream only lists
    files; each micro-batch is then read as a regular delivery, because parsing a line requires its file's header. A
    multipart file is reprocessed whenever a new part arrives, and its quarantined lines are replaced.
    """
    spark = store.spark
    position_schema = "snapshot_date date, folder string, line_no bigint"
    target_tables = {
        spec: store.table(spec.name).create(
            stored_schema(spec, position_schema), spec.identity
        )
        for spec in specs
    }

    def process_batch(listing_df: DataFrame, batch_id: str) -> None:
        dumps = DumpFiles.unpack(
            scan_landing(
                spark,
                landing_dir,
                resolve_source_files([row.path for row in listing_df.collect()]),
            )
        )
        delivery_dates = get_delivery_dates(dumps, specs)

        def load_table(spec: TableSpec) -> None:
            quarantine = Quarantine(store, spec)
            quarantine.forget(dumps.index.filter(F.col("file_name") == spec.file_name))
            _upsert_if_newer(
                target_tables[spec],
                spec,
                quarantine.screen(read_snapshot(dumps, spec), batch_id),
            )

        run_concurrently(
            spark, load_table, [spec for spec in specs if spec.name in delivery_dates]
        )

    reader = spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
    landing_reader = reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
    run_available_now(
        for_each_batch(
            landing_reader.load(escape_glob(landing_dir)).select("path"), process_batch
        ),
        store,
        "landing",
    )
