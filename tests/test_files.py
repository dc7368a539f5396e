import gzip
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from snapsync.film import RATINGS, TABLES
from snapsync.jobs.files import land_gzip
from snapsync.operators.merge import fingerprint_rows
from snapsync.session import create_local_df
from snapsync.sources.chunks import write_chunks
from snapsync.sources.landing import DumpFiles, scan_folder, scan_landing, write_landing
from snapsync.sources.tsv import read_deliveries, read_snapshot, route_files
from snapsync.spec import Field, TableSpec
from tests.support import (
    WEEKS,
    landing_folder_path,
    collect_sorted,
    settings,
    write_dump,
)

LINES_SCHEMA = "line_id bigint, snapshot_date date, folder string, file_name string, line_text string"

# Synthetic dump with deliberately malformed lines.
DIRTY_LINES = [
    "tconst\taverageRating\tnumVotes",
    "tt01\t5.7\t2000",
    "tt02\t\\N\t",
    'tt03\t"6.1\tNA',
    "tt04\t7.0",
    "tt05\t1.0\t2\textra",
    "",
    "tt01\t5.8\t2001",
]


@pytest.mark.parametrize(
    ("name", "ending"),
    [("title.ratings.tsv.gz", "\r\n"), ("ratings + votes.tsv", "\n")],
)
def test_parses_file_with_malformed_lines(spark, tmp_path, name, ending):
    write_dump(tmp_path, name, DIRTY_LINES, ending)
    snapshot_df = read_snapshot(
        DumpFiles.unpack(scan_folder(spark, str(tmp_path), WEEKS[0])),
        replace(RATINGS, file=name),
    )
    assert collect_sorted(snapshot_df, "line_no", *RATINGS.columns, "skip_reason") == [
        (2, "tt01", "5.7", "2000", None),
        (3, "tt02", None, "", None),
        (4, "tt03", '"6.1', "NA", None),
        (5, "tt04", "7.0", None, None),
        (6, "tt05", "1.0", "2", "too_many_cells"),
        (7, "", None, None, "empty"),
        (8, "tt01", "5.8", "2001", None),
    ]


def test_parses_each_file_using_its_own_header(spark, tmp_path, caplog):
    write_dump(
        landing_folder_path(tmp_path, 0, "01"),
        RATINGS.file_name,
        ["numVotes\tjunk\ttconst\ttconst", "5\tx\ttt1\ttt9"],
    )
    write_dump(
        landing_folder_path(tmp_path, 0, "02"),
        RATINGS.file_name,
        ["id\taverageRating", "tt2\t7.0"],
    )
    write_dump(
        landing_folder_path(tmp_path, 1, "01"), RATINGS.file_name, DIRTY_LINES[:1]
    )
    write_dump(landing_folder_path(tmp_path, 2, "01"), "stray.tsv.gz", DIRTY_LINES)
    first, second = read_deliveries(scan_landing(spark, str(tmp_path)), TABLES)
    assert (first.snapshot_date, second.snapshot_date) == (WEEKS[0], WEEKS[1])
    assert list(first.snapshots) == [RATINGS.name]
    assert collect_sorted(
        first.snapshots[RATINGS.name], "folder", *RATINGS.columns
    ) == [
        ("01", "tt1", None, "5"),
        ("02", None, "7.0", None),
    ]
    assert "unknown_name" in caplog.text and "missing_key" in caplog.text


def test_type_mismatch_marks_line_as_skipped(spark, tmp_path):
    stock_spec = TableSpec(
        "stock", (Field("sku"), Field("units", data_type="int")), ("sku",)
    )
    write_dump(tmp_path, stock_spec.file_name, ["sku\tunits", "a\t7", "b\t", "c\tmany"])
    snapshot_df = read_snapshot(
        DumpFiles.unpack(scan_folder(spark, str(tmp_path), WEEKS[0])), stock_spec
    )
    expected = [("a", 7, None), ("b", None, None), ("c", None, "wrong_type:units")]
    assert collect_sorted(snapshot_df, *stock_spec.columns, "skip_reason") == expected


def test_line_numbers_are_contiguous_across_splits_of_uncompressed_file(
    spark, tmp_path
):
    write_dump(
        landing_folder_path(tmp_path, 0), "numbers.tsv", map(str, range(1, 3001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        dumps = DumpFiles.unpack(scan_landing(spark, str(tmp_path)))
    assert dumps.index.count() > 10
    assert collect_sorted(dumps.lines(), "line_no", "line_text", "header") == [
        (n, str(n), "1") for n in range(1, 3001)
    ]


def test_large_file_round_trips_as_part_files(spark):
    rows = [(5 * n, WEEKS[0], "a", "big.tsv.gz", str(n)) for n in range(3000, 0, -1)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        landing_dir = write_landing(create_local_df(spark, rows, LINES_SCHEMA))
    part_files = sorted(Path(landing_dir.removeprefix("file:")).rglob("part-*.gz"))
    assert len(part_files) == 8
    assert gzip.decompress(b"".join(map(Path.read_bytes, part_files))).split() == [
        b"%d" % n for n in range(1, 3001)
    ]
    lines_df = DumpFiles.unpack(scan_landing(spark, landing_dir)).lines()
    assert collect_sorted(lines_df, "file_name", "line_no", "line_text") == [
        ("big.tsv.gz", n, str(n)) for n in range(1, 3001)
    ]


@pytest.mark.parametrize("n_pieces", ["1", "8"])
def test_landing_preserves_byte_order_marks_and_file_names_ignored_by_spark(
    spark, n_pieces
):
    files = [
        ("a", RATINGS.file_name),
        ("a", f"{RATINGS.file_name}._COPYING_"),
        ("b._COPYING_", "x._COPYING_"),
    ]
    expected = [
        (*file, n, "\N{BYTE ORDER MARK}" * (1 + n % 2) + "tconst")
        for file in files
        for n in range(1, 200)
    ]
    rows = [
        (line_id, WEEKS[0], folder, name, text)
        for line_id, (folder, name, _, text) in enumerate(expected)
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": n_pieces,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        dumps = DumpFiles.unpack(
            scan_landing(
                spark, write_landing(create_local_df(spark, rows, LINES_SCHEMA))
            )
        )
    assert (
        collect_sorted(dumps.lines(), "folder", "file_name", "line_no", "line_text")
        == expected
    )
    assert collect_sorted(route_files(dumps.files(), TABLES), "status") == [
        ("missing_key",),
        *[("unknown_name",)] * 2,
    ]


def test_reingesting_file_overwrites_previous_copy(spark, tmp_path):
    def ingest_lines(batch_name, lines):
        rows = [(n, WEEKS[0], "a", *line) for n, line in enumerate(lines)]
        create_local_df(spark, rows, LINES_SCHEMA).write.parquet(
            str(tmp_path / batch_name / "feed_lines.parquet")
        )
        return land_gzip(spark, str(tmp_path / batch_name), str(tmp_path / "store"))

    ingest_lines(
        "first",
        [("x.gz", "head"), ("x.gz", "old"), ("x.gz", "older"), ("y.gz", "kept")],
    )
    ingested_df = ingest_lines("second", [("x.gz", "head"), ("x.gz", "new")])
    expected = [("x.gz", 1, "head"), ("x.gz", 2, "new"), ("y.gz", 1, "kept")]
    assert collect_sorted(ingested_df, "file_name", "line_no", "line_text") == expected


@pytest.mark.parametrize("cell", ["a\tb", "a\nb"])
def test_write_chunks_rejects_values_containing_delimiters(spark, tmp_path, cell):
    ratings_df = fingerprint_rows(
        create_local_df(spark, [("tt1", cell, None)], RATINGS.ddl()), RATINGS
    )
    with pytest.raises(PySparkException, match="tab or line feed"):
        write_chunks(ratings_df, RATINGS, str(tmp_path / "chunks"))
