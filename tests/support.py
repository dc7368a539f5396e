"""Helpers shared by the tests."""

from __future__ import annotations

import gzip
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession

from snapsync.jobs.sql import with_views
from snapsync.session import create_local_df
from snapsync.sources.delivery import as_snapshot
from snapsync.spec import TableSpec

WEEKS = [date(2025, 3, 2) + timedelta(weeks=n) for n in range(5)]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the Parquet files in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def query_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a query against the jobs' shared SQL views and return the rows as tuples."""
    return as_tuples(run_sql(with_views(query), data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"{actual.schema} != {expected.schema}"
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if actual.columns == expected.columns:
        return
    actual_rows = as_tuples(actual)
    expected_rows = as_tuples(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, but {len(expected_rows)} expected"


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(cell is not None, cell) for cell in row]
    )


def digest(cells: Iterable[str | None]) -> bytes:
    """Compute the row fingerprint with an independent XXH64 implementation."""
    return xxhash.xxh64("\x1f".join(cell or "" for cell in cells).encode()).digest()


def make_snapshot(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a snapshot DataFrame from `rows`, with line numbers starting at 1."""
    numbered_rows = [(line_no, *row) for line_no, row in enumerate(rows, start=1)]
    return as_snapshot(
        create_local_df(spark, numbered_rows, f"line_id bigint, {spec.ddl()}"),
        spec,
        "line_id",
    )


def write_archive(folder: Path, spec: TableSpec, rows: Sequence[Sequence]) -> str:
    """Write (week index, arrival time in hours since `WEEKS[0]`, *cells) rows as an archived Parquet table."""
    start = datetime.combine(WEEKS[0], time())
    columns = {
        "line_id": pa.array(range(10, 10 + 3 * len(rows), 3), pa.int64()),
        "snapshot_date": pa.array([WEEKS[row[0]] for row in rows], pa.date32()),
        "landed_at": pa.array(
            [start + timedelta(hours=row[1]) for row in rows], pa.timestamp("us")
        ),
    }
    columns |= {
        name: pa.array([row[i] for row in rows], pa.string())
        for i, name in enumerate(spec.columns, start=2)
    }
    pq.write_table(pa.table(columns), folder / f"{spec.name}.parquet")
    return str(folder)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def edit_distance(left: str, right: str, limit: int) -> int:
    """Compute the Levenshtein distance recursively. If it exceeds `limit`, return some value above `limit`."""
    if abs(len(left) - len(right)) > limit:
        return limit + 1
    prefix_length = len(os.path.commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    if not left or not right or not limit:
        return max(len(left), len(right))
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return 1 + min(edit_distance(*pair, limit - 1) for pair in suffix_pairs)


def write_dump(
    folder: Path, file_name: str, lines: Iterable[str], line_ending: str = "\n"
) -> None:
    """Write a dump file in the publisher's format, gzipped if `file_name` ends in `.gz`."""
    content = "".join(line + line_ending for line in lines).encode()
    folder.mkdir(parents=True, exist_ok=True)
    (folder / file_name).write_bytes(
        gzip.compress(content) if file_name.endswith(".gz") else content
    )


def landing_folder_path(landing_dir: Path, week: int, folder: str = "a") -> Path:
    return landing_dir / f"snapshot_date={WEEKS[week]}" / f"folder={folder}"
