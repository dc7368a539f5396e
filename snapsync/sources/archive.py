"""Archived snapshots: one Parquet table per feed table, holding the raw lines of every delivery.

Each row starts with `line_id` (unique, and increasing within a snapshot), `snapshot_date` and `landed_at`, followed by
the declared columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.operators.clean import clean_rows
from snapsync.operators.dedupe import dedupe_keep_last
from snapsync.session import create_local_df, estimate_num_partitions, union_all
from snapsync.sources.delivery import Delivery, as_snapshot, on_date, split_by_date
from snapsync.spec import TableSpec

ARRIVAL_ORDER = ("landed_at", "line_id")


def archive_schema(spec: TableSpec) -> str:
    return f"line_id bigint, snapshot_date date, landed_at timestamp_ntz, {spec.ddl()}"


def union_tables(
    specs: Iterable[TableSpec], get_df: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Union per-table DataFrames with the same schema, adding `table_name` so that one plan can process them all."""
    return union_all(
        get_df(spec).selectExpr(f"'{spec.name}' AS table_name", "*") for spec in specs
    )


class Archive:
    """Reader for the archived tables stored at `<folder>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._lines: dict[TableSpec, DataFrame] = {}
        self._dates: dict[str, list[date]] = {}

    def table(self, name: str) -> DataFrame:
        """Read a table that is not part of the feed, inferring the schema from its files."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def lines(self, spec: TableSpec) -> DataFrame:
        """Return all raw rows of a feed table."""
        if spec not in self._lines:
            reader = self.spark.read.schema(archive_schema(spec))
            self._lines[spec] = reader.parquet(f"{self.folder}/{spec.name}.parquet")
        return self._lines[spec]

    def keyed(self, spec: TableSpec) -> DataFrame:
        """Return the rows that have a key, with empty strings and null markers converted to null."""
        return clean_rows(self.lines(spec), spec)

    def snapshots(self, spec: TableSpec) -> DataFrame:
        """Return all snapshots, each deduplicated by key, keeping the last line."""
        return dedupe_keep_last(
            self.keyed(spec), ("snapshot_date", *spec.key), ["line_id"]
        )

    def snapshot(self, spec: TableSpec, snapshot_date: date | None) -> DataFrame:
        """Return a single snapshot deduplicated by key, keeping the last line."""
        return dedupe_keep_last(
            self.keyed(spec).filter(on_date(snapshot_date)), spec.key, ["line_id"]
        )

    def current(self, spec: TableSpec, small_sorts: bool = False) -> DataFrame:
        """Return the declared columns of the latest row per key, matching the result of an upsert-only sync.

        Each file split is sorted and deduplicated before the shuffle, and may hold ten million narrow rows. With
        `small_sorts` the rows are counted and repartitioned by key first, which works best with few rows per key.
        """
        df = self.keyed(spec)
        if small_sorts:
            df = df.repartition(
                estimate_num_partitions(self.spark, self.lines(spec).count()), *spec.key
            )
        return dedupe_keep_last(df, spec.key, ["snapshot_date", "line_id"]).select(
            *spec.columns
        )

    def dates_by_table(self, *specs: TableSpec) -> dict[str, list[date]]:
        """Return each table's sorted delivery dates. There is at most one per day, so they are safe to collect."""
        if uncached := [spec for spec in specs if spec.name not in self._dates]:
            rows = (
                union_tables(
                    uncached, lambda spec: self.lines(spec).select("snapshot_date")
                )
                .distinct()
                .collect()
            )
            for spec in uncached:
                self._dates[spec.name] = sorted(
                    day for name, day in rows if name == spec.name
                )
        return {spec.name: self._dates[spec.name] for spec in specs}

    def dates(self, *specs: TableSpec) -> list[date]:
        """Return the sorted dates on which any of the tables was delivered."""
        return sorted(set().union(*self.dates_by_table(*specs).values()))

    def checksums(self, *specs: TableSpec) -> dict[date, str]:
        """Return a checksum per date, in date order, that changes when a line is added, removed or modified."""
        hashes = union_tables(
            specs,
            lambda spec: self.lines(spec).selectExpr(
                "snapshot_date", "xxhash64(*) AS line"
            ),
        )
        checksum = F.expr(
            "concat_ws(':', count(*), hex(bit_xor(xxhash64(table_name, line))))"
        )
        return dict(sorted(hashes.groupBy("snapshot_date").agg(checksum).collect()))

    def first_date(self, *specs: TableSpec) -> date | None:
        return min(self.dates(*specs), default=None)

    def last_date(self, *specs: TableSpec) -> date | None:
        return max(self.dates(*specs), default=None)

    def calendar(self, *specs: TableSpec) -> DataFrame:
        """Return one row per table and delivery: `table_name`, `snapshot_date` and the table's `previous_date`."""
        rows = [
            (name, snapshot_date, previous_date)
            for name, dates in self.dates_by_table(*specs).items()
            for previous_date, snapshot_date in pairwise([None, *dates])
        ]
        return create_local_df(
            self.spark,
            rows,
            "table_name string, snapshot_date date, previous_date date",
        )

    def consecutive(self, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        """Return the old and new sides of all consecutive snapshot pairs, both with the newer `snapshot_date`."""
        dates = (
            self.calendar(spec)
            .dropna()
            .selectExpr("previous_date AS snapshot_date", "snapshot_date AS next_date")
        )
        df = self.keyed(spec)
        old_df = df.join(F.broadcast(dates), "snapshot_date").withColumn(
            "snapshot_date", F.col("next_date")
        )
        new_df = df.filter(~on_date(self.first_date(spec)))
        key = ("snapshot_date", *spec.key)
        return dedupe_keep_last(
            old_df.drop("next_date"), key, ["line_id"]
        ), dedupe_keep_last(new_df, key, ["line_id"])

    def deliveries(self, specs: Sequence[TableSpec]) -> list[Delivery]:
        """Split the archive into deliveries in date order, each with the tables that have rows on its date."""
        snapshots = {
            spec.name: as_snapshot(self.lines(spec), spec, "line_id", ["snapshot_date"])
            for spec in specs
        }
        return split_by_date(snapshots, self.dates_by_table(*specs))
