"""Tests that Parquet min/max statistics let lookups skip most files in a synced table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from snapsync import as_snapshot
from snapsync.film import PEOPLE, TITLES
from snapsync.plans.table_sync import SyncedTable
from tests.support import WEEKS, settings

MANY_FILES_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def unpruned_file_fraction(folder, column, value):
    """Return the fraction of Parquet files in `folder` whose min/max statistics for `column` cover `value`."""

    def may_contain_value(path):
        parquet_file = pq.ParquetFile(path)
        column_index = parquet_file.schema.names.index(column)
        row_group_stats = (
            parquet_file.metadata.row_group(group).column(column_index).statistics
            for group in range(parquet_file.num_row_groups)
        )
        return any(stats.min <= value <= stats.max for stats in row_group_stats)

    paths = list(Path(folder).glob("*.parquet"))
    return sum(map(may_contain_value, paths)) / len(paths)


@pytest.mark.parametrize(
    ("spec", "sought"),
    [
        (PEOPLE, {"primaryname": "Name 500"}),
        (TITLES, {"startyear": "1950", "genres": "Genre 30"}),
    ],
)
def test_each_lookup_column_skips_most_files_of_every_part(spark, store, spec, sought):
    synced = SyncedTable(store, spec).create()
    for week in (0, 1):
        df = spark.range(12_000).selectExpr(
            "id",
            f"string(id) AS {spec.key[0]}",
            f"concat('Name ', pmod(hash(id, {week}, 1), 1000)) AS primaryname",
            f"string(1900 + pmod(hash(id, {week}, 2), 120)) AS startyear",
            f"concat('Genre ', pmod(hash(id, {week}, 3), 60)) AS genres",
        )
        with settings(spark, MANY_FILES_CONF):
            synced.load(as_snapshot(df, spec, "id"), WEEKS[week])
    assert len(synced.table.head.parts) == 2
    for part in synced.table.head.parts:
        for column, value in sought.items():
            assert (
                0
                < unpruned_file_fraction(
                    f"{synced.table.path}/{part.folder}", column, value
                )
                < 0.3
            )
