"""Chunk files for database bulk loaders: headerless, unquoted TSV with the hex row hash as the first field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.functions.cells import concat_cells
from snapsync.functions.hashing import from_hex, to_hex
from snapsync.spec import ROW_HASH, TableSpec

CHUNK_ROWS = 150_000


def write_chunks(
    df: DataFrame, spec: TableSpec, output_dir: str, chunk_rows: int = CHUNK_ROWS
) -> None:
    """Write rows and their hashes to a new directory as UTF-8 files of at most `chunk_rows` lines.

    Nulls are written as empty fields. Fields are unquoted, so a value containing a tab or line feed fails the job.
    """
    line = concat_cells(
        [to_hex(ROW_HASH), *(F.expr(f"string(`{name}`)") for name in spec.columns)],
        null_as="",
    )
    n_separators = F.octet_length("line") - F.octet_length(
        F.replace("line", F.lit("\t"))
    )
    valid = (n_separators == len(spec.columns)) & ~F.contains("line", F.lit("\n"))
    validated = F.when(valid, F.col("line")).otherwise(
        F.raise_error(f"a cell of {spec.name} holds a tab or line feed")
    )
    lines_df = df.select(line.alias("line")).select(validated)
    lines_df.write.option("maxRecordsPerFile", chunk_rows).text(
        output_dir, lineSep="\n"
    )


def read_chunk_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of chunk files into a single `line_text` column."""
    return spark.read.text(input_dir, lineSep="\n").toDF("line_text")


def read_chunks(spark: SparkSession, input_dir: str, spec: TableSpec) -> DataFrame:
    """Parse chunk files into an 8-byte `row_hash` and the declared columns by position. Empty fields stay empty."""
    fields_df = read_chunk_lines(spark, input_dir).select(
        F.split("line_text", "\t").alias("fields")
    )
    columns = (
        F.expr(f"get(fields, {index}) AS `{name}`")
        for index, name in enumerate(spec.columns, start=1)
    )
    return fields_df.select(from_hex(F.get("fields", 0)).alias(ROW_HASH), *columns)
