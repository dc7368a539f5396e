"""Read dump files from a landing directory as numbered lines.

A landing directory is laid out as `snapshot_date=<date>/folder=<drop folder>/<file name>`. Files are plain or gzipped
UTF-8 text. Since gzip is not splittable, a landing directory may instead store every file as a directory
`file_name=<file name>` of part files, which are read in name order as one file. A byte order mark (BOM) at the start
of a file or part file is treated as an encoding signature and stripped; anywhere else U+FEFF is kept as data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapsync.operators.sequences import (
    OFFSET,
    SEQUENCE,
    SLICE,
    slice_by_range,
    compute_slice_offsets,
)
from snapsync.scratch import save, new_scratch_path
from snapsync.sources.filesystem import FileSystem, escape_glob

FILE_KEY = ("snapshot_date", "folder", "file_name")
MAX_BROADCAST_INDEX_BYTES = 256 << 20

_DATE_PREFIX = "snapshot_date="
_PIECES_PREFIX = "file_name="
_INDEX_ROW_BYTES = 200
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_HIDDEN_SUFFIX = "._COPYING_"


def strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _escape_leading_bom(sorted_df: DataFrame) -> DataFrame:
    """Prepend a BOM to each part file that starts with U+FEFF, so that readers strip only the added BOM."""

    def prepend_bom(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = None
        for batch in batches:
            file_keys = [
                last_key,
                *zip(*(batch[name].to_pylist() for name in FILE_KEY), strict=True),
            ]
            is_first = pa.array(
                [key != previous_key for previous_key, key in pairwise(file_keys)],
                pa.bool_(),
            )
            lines = batch["line_text"]
            last_key = file_keys[-1]
            escaped_lines = pc.replace_substring_regex(
                lines, f"^{_BYTE_ORDER_MARK}", 2 * _BYTE_ORDER_MARK
            )
            yield batch.set_column(
                batch.num_columns - 1,
                "line_text",
                pc.if_else(is_first, escaped_lines, lines),
            )

    return sorted_df.mapInArrow(prepend_bom, sorted_df.schema)


def _escape_hidden_folders(spark: SparkSession, root: str) -> None:
    """Percent-encode the last character of `._COPYING_` directory names, which Spark's readers otherwise skip."""
    fs = FileSystem(spark, root)
    for pattern in ("*/*/*", "*/*"):
        for directory in fs.matching(root, f"{pattern}{_HIDDEN_SUFFIX}"):
            fs.move(directory, f"{directory.removesuffix('_')}%5F")


def write_landing(
    lines_df: DataFrame, landing_dir: str | None = None, compression: str = "gzip"
) -> str:
    """Write a table of lines (`FILE_KEY`, `line_id`, `line_text`) to a new landing directory and return its path.

    The directory defaults to scratch space. Lines are range-partitioned, so a large file is written in several parts.
    """
    landing_dir = landing_dir or new_scratch_path(lines_df.sparkSession, "landing")
    sort_cols = [*FILE_KEY, "line_id"]
    sorted_df = (
        lines_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(*sort_cols, "line_text")
    )
    if not lines_df.filter(F.col("line_text").startswith(_BYTE_ORDER_MARK)).isEmpty():
        sorted_df = _escape_leading_bom(sorted_df).sortWithinPartitions(*sort_cols)
    sorted_df.drop("line_id").write.partitionBy(*FILE_KEY).text(
        landing_dir, compression=compression, lineSep="\n"
    )
    _escape_hidden_folders(lines_df.sparkSession, landing_dir)
    return landing_dir


def list_landed_dates(spark: SparkSession, landing_dir: str) -> list[date]:
    """Return the sorted delivery dates in a landing directory."""
    names = FileSystem(spark, landing_dir).names(landing_dir)
    return [
        date.fromisoformat(name.removeprefix(_DATE_PREFIX))
        for name in names
        if name.startswith(_DATE_PREFIX)
    ]


def delivery_folder(landing_dir: str, snapshot_date: date) -> str:
    return f"{landing_dir}/{_DATE_PREFIX}{snapshot_date.isoformat()}"


def resolve_source_files(paths: Sequence[str]) -> list[str]:
    """Resolve new paths to source files. A part file maps to its directory, since it may not contain the header."""
    parents = ((path, path.rpartition("/")[0]) for path in paths)
    files = {
        parent if parent.rpartition("/")[2].startswith(_PIECES_PREFIX) else path
        for path, parent in parents
    }
    return sorted(files)


def scan_landing(
    spark: SparkSession, landing_dir: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read the lines of a landing directory, or of the given `paths` in it, with their file key and scan position."""
    if not FileSystem(spark, landing_dir).names(landing_dir):
        return scan_folder(spark, landing_dir, date.today())
    reader = spark.read.schema(
        "value string, snapshot_date date, folder string"
    ).option("basePath", landing_dir)
    return _with_line_positions(
        reader.text(
            [escape_glob(path) for path in paths or [landing_dir]], lineSep="\n"
        )
    )


def scan_folder(spark: SparkSession, directory: str, snapshot_date: date) -> DataFrame:
    """Read the files of one delivery from an unpartitioned directory, with the same schema as `scan_landing`."""
    text_df = spark.read.text(escape_glob(directory), lineSep="\n")
    return _with_line_positions(
        text_df.withColumns(
            {"snapshot_date": F.lit(snapshot_date), "folder": F.lit("")}
        )
    )


def _with_line_positions(df: DataFrame) -> DataFrame:
    """Add each line's slice (file split) and sequence number. A split is read in order, so numbers are consecutive."""
    name = "_metadata.file_name"
    file_name_expr = (
        "string(file_name)"
        if "file_name" in df.columns
        else f"url_decode(replace({name}, '+', '%2B'))"
    )
    return df.select(
        "snapshot_date",
        "folder",
        F.expr(file_name_expr).alias("file_name"),
        F.expr(
            f"struct(length({name}) AS digits, {name} AS piece, _metadata.file_block_start AS start)"
        ).alias(SLICE),
        F.monotonically_increasing_id().alias(SEQUENCE),
        strip_trailing_cr(F.col("value")).alias("line_text"),
    )


@dataclass(frozen=True)
class DumpFiles:
    """Decompressed dump files: their lines in a splittable format, and an index with one row per file slice.

    The index holds each slice's line offset and its file's `header` and `n_lines`, so joining to it assigns
    line numbers and headers without sorting any file.
    """

    scanned: DataFrame
    index: DataFrame
    index_bytes: int

    @classmethod
    def unpack(cls, scan_df: DataFrame) -> DumpFiles:
        """Decompress the scanned files once into scratch space, partitioned by date and file name."""
        spark = scan_df.sparkSession
        scratch_path = new_scratch_path(scan_df.sparkSession, "lines")
        scan_df.write.parquet(scratch_path, partitionBy=["snapshot_date", "file_name"])
        _escape_hidden_folders(spark, scratch_path)
        return cls.from_copy(
            spark.read.schema(scan_df.schema).parquet(escape_glob(scratch_path))
        )

    @classmethod
    def from_table(cls, lines_df: DataFrame) -> DumpFiles:
        """Create an instance from a table of `FILE_KEY`, `line_id` and `line_text`."""
        stripped_df = lines_df.withColumn(
            "line_text", strip_trailing_cr(F.col("line_text"))
        )
        return cls.from_copy(slice_by_range(stripped_df, [*FILE_KEY, "line_id"]))

    @classmethod
    def from_copy(cls, scan_df: DataFrame) -> DumpFiles:
        """Create an instance from a scan, which must be materialized so that its line positions are stable."""
        slices_df = compute_slice_offsets(
            scan_df, FILE_KEY, header=F.min_by("line_text", SEQUENCE)
        )
        index_df = slices_df.select(
            *FILE_KEY,
            SLICE,
            OFFSET,
            F.first("header")
            .over(Window.partitionBy(*FILE_KEY).orderBy(SLICE))
            .alias("header"),
            F.expr("group_size - 1 AS n_lines"),
        )
        saved_index = save(
            index_df,
            n_bytes=F.expr(
                f"sum(octet_length(concat(folder, header)) + {_INDEX_ROW_BYTES})"
            ),
        )
        return cls(scan_df, saved_index.rows, saved_index.metrics["n_bytes"] or 0)

    def files(self) -> DataFrame:
        """Return one row per file: `FILE_KEY`, `header` and `n_lines` (the line count excluding the header)."""
        return self.index.select(*FILE_KEY, "header", "n_lines").distinct()

    def lines(
        self, file_names: Sequence[str] | None = None, **file_exprs: Column
    ) -> DataFrame:
        """Return `FILE_KEY`, `line_no` (1 for the header), `line_text` and `header` for the named files (default: all).

        `file_exprs` adds expressions over `header` that are evaluated on the index instead of once per line.
        """
        index_df = self.index.withColumns(file_exprs)
        if self.index_bytes <= MAX_BROADCAST_INDEX_BYTES:
            index_df = F.broadcast(index_df)
        df = self.scanned.join(index_df, [*FILE_KEY, SLICE])
        if file_names is not None:
            df = df.filter(F.col("file_name").isin(*file_names))
        return df.select(
            *FILE_KEY,
            F.expr(f"{SEQUENCE} + {OFFSET} AS line_no"),
            "line_text",
            "header",
            *file_exprs,
        )
