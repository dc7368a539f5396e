"""Parse dump files as unquoted TSV according to a table spec.

Spark's CSV reader is unsuitable for these dumps: it turns empty cells into null, cannot drop long lines while padding
short ones, and applies the first file's header to all files.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.functions.cells import has_value
from snapsync.operators.clean import normalize_nulls
from snapsync.session import create_local_df
from snapsync.sources.delivery import Delivery, split_by_date
from snapsync.sources.landing import FILE_KEY, DumpFiles
from snapsync.spec import TableSpec

log = logging.getLogger(__name__)

UNLOADABLE_STATUSES = ("unknown_name", "missing_key")


def _skip_reason(n_cells_expr: str) -> Column:
    return F.expr(
        f"CASE WHEN line_text = '' THEN 'empty' WHEN {n_cells_expr} > n_expected THEN 'too_many_cells' END"
    )


def split_lines(dumps: DumpFiles, spec: TableSpec) -> DataFrame:
    """Split a table's data lines into raw string columns, with a `skip_reason` for malformed lines.

    Column positions come from each file's own header. Undeclared columns are dropped; columns missing from the header
    or from the end of a short line are null.
    """
    header_names = F.split("header", "\t")
    positions = {
        f"_at_{field.name}": F.array_position(header_names, field.header)
        for field in spec.fields
    }
    lines_df = dumps.lines(
        [spec.file_name], n_expected=F.size(header_names), **positions
    ).filter("line_no > 1")
    # The explode blocks predicate pushdown, which would split the line again for each filter term.
    split_df = lines_df.withColumn(
        "_cells", F.explode(F.array(F.split("line_text", "\t")))
    )
    cells = (
        F.expr(f"get(_cells, int(_at_{name}) - 1) AS `{name}`") for name in spec.columns
    )
    return split_df.select(
        *FILE_KEY,
        "line_no",
        *cells,
        "line_text",
        _skip_reason("size(_cells)").alias("skip_reason"),
    )


def read_snapshot(dumps: DumpFiles, spec: TableSpec) -> DataFrame:
    """Read a snapshot for syncing: parse it with `split_lines` and convert null markers to null.

    Non-string columns are cast to their declared types. A line with a failed cast gets a `skip_reason`.
    """
    df = normalize_nulls(split_lines(dumps, spec), spec.columns)
    for field in (field for field in spec.fields if not field.is_text):
        value = F.col(field.name).try_cast(field.data_type)
        cast_error = F.when(
            has_value(field.name) & value.isNull(), f"wrong_type:{field.name}"
        )
        df = df.withColumns(
            {field.name: value, "skip_reason": F.coalesce("skip_reason", cast_error)}
        )
    return df


def classify_lines(dumps: DumpFiles, tables: Sequence[TableSpec]) -> DataFrame:
    """Annotate each data line of the declared files with `n_cells`, `n_expected`, `problem` (if any) and `skipped`."""
    lines_df = dumps.lines(
        [spec.file_name for spec in tables], n_expected=F.size(F.split("header", "\t"))
    )
    n_cells = F.when(F.col("line_text") == "", 0).otherwise(
        F.size(F.split("line_text", "\t"))
    )
    warning_reason = F.expr(
        "CASE WHEN n_cells < n_expected THEN 'too_few_cells' WHEN line_text = header THEN 'repeated_header' END"
    )
    skip_reason = _skip_reason("n_cells")
    return (
        lines_df.filter("line_no > 1")
        .withColumn("n_cells", n_cells)
        .withColumns(
            {
                "problem": F.coalesce(skip_reason, warning_reason),
                "skipped": F.isnotnull(skip_reason),
            }
        )
        .select(
            *FILE_KEY,
            "line_no",
            "problem",
            "n_cells",
            "n_expected",
            "skipped",
            "line_text",
        )
    )


def _join_table_specs(
    files_df: DataFrame, tables: Sequence[TableSpec], how: str
) -> DataFrame:
    rows = [
        (
            spec.file_name,
            spec.name,
            [field.header for field in spec.fields],
            [field.header for field in spec.fields if field.name in spec.key],
        )
        for spec in tables
    ]
    ddl = "file_name string, table_name string, declared array<string>, declared_key array<string>"
    specs_df = create_local_df(files_df.sparkSession, rows, ddl)
    return files_df.join(specs_df, "file_name", how).withColumn(
        "names", F.split("header", "\t")
    )


def route_files(files_df: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Assign each file a `table_name` and a `status`: `unknown_name`, `missing_key`, `no_rows` or `ok`."""
    status_expr = """
        CASE WHEN table_name IS NULL THEN 'unknown_name'
             WHEN size(array_except(declared_key, names)) > 0 THEN 'missing_key'
             WHEN n_lines = 0 THEN 'no_rows'
             ELSE 'ok' END AS status"""
    return _join_table_specs(files_df, tables, "left").selectExpr(
        *FILE_KEY, "table_name", "n_lines", status_expr
    )


def compare_headers(files_df: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Report schema drift, with one row per declared file and `missing`, `unexpected` or `moved` header column."""
    positions_df = (
        _join_table_specs(files_df, tables, "inner")
        .withColumn("header_name", F.explode(F.array_union("declared", "names")))
        .withColumn(
            "declared_position",
            F.expr("int(nullif(array_position(declared, header_name), 0))"),
        )
        .withColumn(
            "file_position",
            F.expr("int(nullif(array_position(names, header_name), 0))"),
        )
    )
    drift_expr = """
        CASE WHEN file_position IS NULL THEN 'missing' WHEN declared_position IS NULL THEN 'unexpected'
             ELSE 'moved' END AS drift"""
    return positions_df.filter(
        "declared_position IS DISTINCT FROM file_position"
    ).selectExpr(
        *FILE_KEY,
        "header_name",
        "declared_position",
        "file_position",
        drift_expr,
        "n_lines",
    )


def get_delivery_dates(
    dumps: DumpFiles, tables: Sequence[TableSpec]
) -> dict[str, set[date]]:
    """Return the dates on which each table has files, and log files that cannot be loaded.

    Files with unknown names are never read. If a header lacks a key column, the file's rows are read with a null
    key, so that a sync quarantines or rejects them.
    """
    grouped_files = route_files(dumps.files(), tables).groupBy(
        "table_name", "snapshot_date", "status"
    )
    dates = defaultdict(set)
    for table_name, day, status, n_files, example_file in grouped_files.agg(
        F.count("*"), F.min("file_name")
    ).collect():
        if table_name is not None:
            dates[table_name].add(day)
        if status in UNLOADABLE_STATUSES:
            log.warning(
                "%s: %d file(s) such as %s cannot be loaded: %s",
                day,
                n_files,
                example_file,
                status,
            )
    return dict(dates)


def read_deliveries(scan_df: DataFrame, tables: Sequence[TableSpec]) -> list[Delivery]:
    """Unpack the scanned files and return them as deliveries in date order."""
    dumps = DumpFiles.unpack(scan_df)
    dates = get_delivery_dates(dumps, tables)
    return split_by_date(
        {
            spec.name: read_snapshot(dumps, spec)
            for spec in tables
            if spec.name in dates
        },
        dates,
    )
