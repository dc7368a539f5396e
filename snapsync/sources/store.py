"""Parquet tables with atomic commits.

Plain Parquet has no MERGE and cannot be overwritten while it is being read. Each write therefore goes to a new
directory (a *part*) and becomes visible through a small numbered commit file that lists the table's parts. Upserts are
merge-on-read: only the incoming rows are written, and readers filter out older rows with the same keys. Committed
parts are never deleted, so a DataFrame keeps reading the version it was created from. Concurrent writers are not
supported.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapsync.scratch import save, new_scratch_path
from snapsync.session import union_all
from snapsync.sources.filesystem import FileSystem, escape_glob

_VERSION = "_version"
_BAND = "_band"
_KEPT = "_kept"

MAX_OVERRIDING_PARTS = 32
MAX_APPENDED_PARTS = 32
MIN_ROWS_TO_COMPACT = 1_000_000
MIN_ROWS_TO_PRUNE = 1_000_000


@dataclass(frozen=True)
class Layout:
    """Physical layout of each part: directories partitioned by `partition_by`, files clustered by `sort_by`."""

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def deal(
        self, rows: DataFrame, leading_col: str, key: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Range-partition the rows, by `leading_col` first, and return them with the per-partition sort columns.

        A plain multi-column sort only clusters the first column. Instead, rows are split into range buckets by each
        column in turn and sorted by the last within a bucket, so each file covers a narrow range of every column.
        The key ends each ordering, so that a skewed value is spread over many files.
        """
        n_files = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        prefix_cols = [leading_col, *self.partition_by]
        for depth, column in enumerate(self.sort_by[:-1], start=1):
            n_buckets = math.ceil(n_files ** (depth / len(self.sort_by)))
            rows = rows.repartitionByRange(
                n_buckets, *prefix_cols[1:], column, *key
            ).withColumn(_BAND, F.spark_partition_id())
            prefix_cols = [leading_col, *self.partition_by, _BAND]
        range_cols = [*prefix_cols, *self.sort_by[-1:], *key]
        return rows.repartitionByRange(*range_cols), range_cols[1:]


@dataclass(frozen=True)
class Part:
    """The output directory of one write. If `overrides` is set, its rows replace all earlier rows with the same key."""

    folder: str
    version: int
    n_rows: int
    overrides: bool = False
    batch: str | None = None


@dataclass(frozen=True)
class Commit:
    """Table metadata at one version. `last_batch` and `notes` let a writer commit its progress with its rows."""

    version: int
    columns: dict[str, str]
    key: Sequence[str] = ()
    layout: Layout = Layout()
    parts: Sequence[Part] = ()
    last_batch: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)


def _get_column_types(schema: StructType | str) -> dict[str, str]:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return {column.name: column.dataType.simpleString() for column in fields}


def _filter_by_batch_keys(
    stored_df: DataFrame, parts: Sequence[Part], batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key occurs in the batch, to avoid shuffling a large table for a small batch.

    For a large table the keys are materialized first. Their range is then pushed down to the scan to skip files and
    row groups, and Spark knows their size and can broadcast them if they are small enough.
    """
    if sum(part.n_rows for part in parts) < MIN_ROWS_TO_PRUNE:
        return stored_df.join(batch.select(*key), list(key), "left_semi")
    keys = save(
        batch.select(*key).distinct(), least=F.min(key[0]), greatest=F.max(key[0])
    )
    # Other types, such as timestamps, do not round-trip through Python in every time zone.
    if isinstance(keys.metrics["least"], str | int):
        stored_df = stored_df.filter(
            F.col(key[0]).between(keys.metrics["least"], keys.metrics["greatest"])
        )
    return stored_df.join(keys.rows, list(key), "left_semi")


def _should_compact(parts: Sequence[Part]) -> bool:
    """Return True if upsert parts are too numerous or too large relative to the rest, to bound read amplification."""
    upsert_row_counts = [part.n_rows for part in parts if part.overrides]
    n_base_rows = sum(part.n_rows for part in parts) - sum(upsert_row_counts)
    return len(upsert_row_counts) > MAX_OVERRIDING_PARTS or sum(
        upsert_row_counts
    ) > max(n_base_rows, MIN_ROWS_TO_COMPACT)


class StoredTable:
    """A versioned Parquet table stored in one directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)
        self._head: Commit | None = None

    @property
    def version(self) -> int:
        """The latest commit version, or 0 if the table does not exist."""
        latest_file = self._files.last_name(f"{self.path}/_commits", "[0-9]*.json")
        return int(latest_file.removesuffix(".json")) if latest_file else 0

    @property
    def head(self) -> Commit:
        version = self.version
        if not version:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if self._head is None or self._head.version != version:
            metadata = json.loads(self._files.read_text(self._commit_path(version)))
            parts = [Part(**part) for part in metadata["parts"]]
            self._head = Commit(
                **{**metadata, "layout": Layout(**metadata["layout"]), "parts": parts}
            )
        return self._head

    def has_applied(self, batch: str) -> bool:
        """Return whether this batch or a later one is committed. Batch labels must sort in batch order."""
        last_batch = self.head.last_batch
        return last_batch is not None and batch <= last_batch

    def is_declared_as(self, schema: StructType | str, key: Sequence[str]) -> bool:
        head = self.head
        return list(head.columns.items()) == list(
            _get_column_types(schema).items()
        ) and tuple(head.key) == tuple(key)

    def reset(
        self,
        schema: StructType | str,
        key: Sequence[str] = (),
        layout: Layout = Layout(),
        **notes: Any,
    ) -> StoredTable:
        """Drop the table if it exists, and create it empty."""
        self._publish(
            Commit(
                self.version + 1, _get_column_types(schema), key, layout, notes=notes
            )
        )
        return self

    def create(
        self,
        schema: StructType | str,
        key: Sequence[str] = (),
        layout: Layout = Layout(),
        **notes: Any,
    ) -> StoredTable:
        """Create the table if it does not exist. An existing table must have the same schema and key."""
        if not self.version:
            return self.reset(schema, key, layout, **notes)
        if not self.is_declared_as(schema, key):
            raise ValueError(
                f"{self.path} is stored under another declaration; migrate or rebuild it"
            )
        return self

    def read(self, since: int = 0) -> DataFrame:
        """Return the current rows, optionally only those written after version `since`."""
        head = self.head
        df = self._current(head, [part for part in head.parts if part.version > since])
        return (df.filter(F.col(_VERSION) > since) if since else df).select(
            *head.columns
        )

    def read_matching(self, batch: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the current rows that match the batch on `columns`, without shuffling the rest of the table."""
        return _filter_by_batch_keys(self.read(), self.head.parts, batch, columns)

    def lookup(
        self, columns: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the key and latest `columns` of a table with unique keys, shuffling only those columns once.

        A join on the key can reuse that shuffle. `keys` filters the result, as in `read_matching`.
        """
        head = self.head
        df = self._scan(head, head.parts)
        if keys is not None and head.parts:
            df = _filter_by_batch_keys(df, head.parts, keys, head.key)
        if not any(part.overrides for part in head.parts):
            return df.select(*head.key, *columns)
        return df.groupBy(*head.key).agg(
            *(F.max_by(name, _VERSION).alias(name) for name in columns)
        )

    def replace(
        self, rows: DataFrame, key: Sequence[str] = (), layout: Layout = Layout()
    ) -> DataFrame:
        """Create or replace the table with `rows`, and return its new contents."""
        self._fill(
            Commit(self.version, _get_column_types(rows.schema), key, layout), rows
        )
        return self.read()

    def rewrite(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the data and schema and merge in `notes`, preserving the key, layout and recorded progress."""
        head = self.head
        self._fill(
            replace(
                head,
                columns=_get_column_types(rows.schema),
                parts=(),
                notes=head.notes | notes,
            ),
            rows,
        )

    def compact(self) -> None:
        """Rewrite the current rows as one part in the table's layout. Readers see the same rows as before."""
        head = self.head
        if len(head.parts) > 1:
            self._fill(replace(head, parts=()), self._current(head, head.parts))

    def merge_small_parts(self) -> None:
        """Compact appended parts once there are too many, skipping leading parts larger than all later ones combined.

        Compacted batches can no longer be replaced, so a stream calls this before appending a new batch.
        """
        head = self.head
        if len(head.parts) <= MAX_APPENDED_PARTS or any(
            part.overrides for part in head.parts
        ):
            return
        sizes = [part.n_rows for part in head.parts]
        n_large = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), 0
        )
        merged, _ = self._write(head, self._scan(head, head.parts[n_large:]))
        self._publish(
            replace(head, version=merged.version, parts=[*head.parts[:n_large], merged])
        )

    def append(self, rows: DataFrame, batch: str | None = None, **notes: Any) -> int:
        """Append rows and return the row count. Rows previously appended with the same `batch` are replaced."""
        part, _ = self.stage(rows)
        self.commit_append(part, batch, **notes)
        return part.n_rows

    def upsert(self, rows: DataFrame, batch: str | None = None, **notes: Any) -> int:
        """Upsert rows, replacing all stored rows with the same key, and return the number of rows written."""
        part, _ = self.stage(rows)
        self.commit_upsert(part, batch, **notes)
        return part.n_rows

    def stage(
        self, rows: DataFrame, keep: Column | None = None, **metrics: Column
    ) -> tuple[Part, dict[str, Any]]:
        """Write the rows that satisfy `keep` without committing them, and compute `metrics` over all input rows."""
        return self._write(self.head, rows, keep, **metrics)

    def read_staged(self, part: Part) -> DataFrame:
        """Read a part written by `stage`."""
        head = self.head
        return self._scan(head, [part] if part.n_rows else []).select(*head.columns)

    def commit_rewrite(self, part: Part, **notes: Any) -> None:
        """Commit a staged part as a full overwrite."""
        self._commit(self.head, [], part, None, notes)

    def commit_append(self, part: Part, batch: str | None = None, **notes: Any) -> None:
        """Commit a staged part as an `append`."""
        head = self.head
        retained_parts = [
            existing
            for existing in head.parts
            if batch is None or existing.batch != batch
        ]
        self._commit(head, retained_parts, replace(part, batch=batch), batch, notes)

    def commit_upsert(self, part: Part, batch: str | None = None, **notes: Any) -> None:
        """Commit a staged part as an `upsert`, and compact the table if needed."""
        head = self.head
        self._commit(
            head, head.parts, replace(part, overrides=bool(head.parts)), batch, notes
        )
        if _should_compact(self.head.parts):
            self.compact()

    def note(self, **notes: Any) -> None:
        """Record `notes` in a metadata-only commit."""
        head = self.head
        if head.notes | notes != head.notes:
            self._publish(
                replace(head, version=head.version + 1, notes=head.notes | notes)
            )

    def unused_folders(self) -> list[str]:
        """List directories of superseded versions and failed writes. Only delete them while no writer is running."""
        active_folders = {part.folder for part in self.head.parts}
        return [
            f"{self.path}/{name}"
            for name in self._files.names(self.path)
            if name not in active_folders
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:09d}.json"

    def _publish(self, commit: Commit) -> None:
        self._files.publish_text(
            self._commit_path(commit.version), json.dumps(asdict(commit)), self.path
        )
        self._head = commit

    def _commit(
        self,
        head: Commit,
        retained_parts: Sequence[Part],
        part: Part,
        batch: str | None,
        notes: dict,
    ) -> None:
        if part.version != head.version + 1:
            raise RuntimeError(f"another writer changed {self.path}")
        parts = [*retained_parts, part] if part.n_rows else list(retained_parts)
        last_batch = max(filter(None, (head.last_batch, batch)), default=None)
        notes = {**head.notes, **notes}
        if (parts, last_batch, notes) != (
            list(head.parts),
            head.last_batch,
            head.notes,
        ):
            self._publish(
                replace(
                    head,
                    version=part.version,
                    parts=parts,
                    last_batch=last_batch,
                    notes=notes,
                )
            )

    def _fill(self, base_commit: Commit, rows: DataFrame) -> None:
        part, _ = self._write(base_commit, rows)
        self._publish(
            replace(
                base_commit, version=part.version, parts=[part] if part.n_rows else []
            )
        )

    def _write(
        self,
        head: Commit,
        rows: DataFrame,
        keep: Column | None = None,
        **metrics: Column,
    ) -> tuple[Part, dict[str, Any]]:
        version = head.version + 1
        folder = f"v{version}-{uuid.uuid4().hex}"
        rows = rows.withColumn(_KEPT, F.lit(True) if keep is None else keep)
        sort_cols = []
        if head.layout.partition_by or head.layout.sort_by:
            rows, sort_cols = head.layout.deal(rows, _KEPT, head.key)
        # Observe metrics in the final stage, where Spark counts a retried task only once.
        observation = Observation()
        metric_exprs = (
            metric.alias(name)
            for name, metric in {"n_kept": F.count_if(_KEPT), **metrics}.items()
        )
        rows = rows.observe(observation, *metric_exprs).filter(_KEPT)
        if sort_cols:
            rows = rows.sortWithinPartitions(*sort_cols)
        rows = rows.select(
            *head.columns,
            _VERSION if _VERSION in rows.columns else F.lit(version).alias(_VERSION),
        )
        if _get_column_types(rows.schema) != {**head.columns, _VERSION: "int"}:
            raise ValueError(
                f"{self.path} holds {head.columns}, not {rows.schema.simpleString()}"
            )
        rows.write.parquet(
            f"{self.path}/{folder}", partitionBy=list(head.layout.partition_by)
        )
        observed_metrics = observation.get
        part = Part(folder, version, observed_metrics.pop("n_kept"))
        if not part.n_rows:
            self._files.remove(f"{self.path}/{folder}")
        return part, observed_metrics

    def _scan(self, head: Commit, parts: Sequence[Part]) -> DataFrame:
        columns = {**head.columns, _VERSION: "int"}
        if not parts:
            null_exprs = ", ".join(
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in columns.items()
            )
            return self.spark.sql(f"SELECT {null_exprs} LIMIT 0")
        reader = self.spark.read.schema(
            ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
        )
        paths = [escape_glob(f"{self.path}/{part.folder}") for part in parts]
        return (
            union_all(map(reader.parquet, paths))
            if head.layout.partition_by
            else reader.parquet(*paths)
        )

    def _current(self, head: Commit, parts: Sequence[Part]) -> DataFrame:
        df = self._scan(head, parts)
        upsert_parts = [part for part in parts[1:] if part.overrides]
        if not upsert_parts:
            return df
        latest_versions_df = (
            self._scan(head, upsert_parts)
            .groupBy(*head.key)
            .agg(F.max(_VERSION).alias(_VERSION))
        )
        key_condition = " AND ".join(
            f"old.`{name}` = new.`{name}`" for name in head.key
        )
        is_superseded = F.expr(f"{key_condition} AND old.{_VERSION} < new.{_VERSION}")
        return df.alias("old").join(
            latest_versions_df.alias("new"), is_superseded, "left_anti"
        )


class Store:
    """A directory of stored tables. `root` defaults to a new scratch directory that lasts for the session."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "store")).rstrip("/")

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def new_folder(self, name: str) -> str:
        """Return a new unique path under `name` for non-table files."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"
