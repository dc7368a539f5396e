"""Write pages to WARC archives and read them back, skipping corrupt data.

Archives are written through Spark's built-in file sink, so any Hadoop file system is supported and failed or retried
tasks leave no orphaned files. Each file is read by a single task, so the writer limits file size.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from snapsync.llm.batches import values
from snapsync.llm.frames import column, materialize_lookup, text_column
from snapsync.llm.warc_format import (
    MAX_UNIT_BYTES,
    Gap,
    Record,
    digest_to_hex,
    compute_labelled_digest,
    serialise_record,
    recover_records,
)
from snapsync.scratch import materialize
from snapsync.sources.filesystem import FileSystem, escape_glob

MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 20_000
MAX_LOADED_FILE_BYTES = 64 << 20

# WARC extension fields that store the page id and, for revisit records, the id of the referenced page.
PAGE_ID_FIELD = "WARC-Page-ID"
REFERS_TO_PAGE_FIELD = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_COMPRESSION_LEVEL = 4
_BATCH_BYTES = 4 << 20
_ENTRY_OVERHEAD_BYTES = 1 << 10

_ENTRY_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("fault", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("http_head", pa.string()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
    ]
)


def _mark_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add `refers_to`, computed from digests only and joined back on id so that frequent payloads cause no join skew."""
    digest = F.when(F.length("payload") >= min_bytes, F.unhex(F.sha2("payload", 256)))
    with_digest = captures.withColumn("digest", digest)
    digests = materialize(with_digest.select("id", "digest")).dropna()
    groups = digests.groupBy("digest").agg(
        F.max("id").alias("refers_to"), F.count("*").alias("n")
    )
    duplicates = digests.join(
        materialize_lookup(groups.where("n > 1").drop("n")).rows, "digest"
    ).where("id <> refers_to")
    revisits = materialize_lookup(duplicates.distinct())
    if not revisits.n_rows:
        return captures.withColumn("refers_to", F.lit(None))
    return with_digest.join(revisits.rows, ["id", "digest"], "left")


def _build_page_record(
    page_id: str | None,
    url: str | None,
    payload: bytes,
    refers_to: str | None,
    date: str,
) -> bytes:
    digest = compute_labelled_digest(payload)

    def build_record_id(target_page_id: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = quote(page_id)
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if refers_to is None:
        return serialise_record(fields, http_head.encode() + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(refers_to),
        REFERS_TO_PAGE_FIELD: quote(refers_to),
    }
    return serialise_record(fields, http_head.encode())


def _gzip_with_trailing_zero(record: bytes) -> bytes:
    """Gzip a record, appending an empty member if the last byte (the high byte of the size field) is nonzero."""
    member = zlib.compress(record, _COMPRESSION_LEVEL, wbits=31)
    return member + zlib.compress(b"", wbits=31) if member[-1] else member


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    id_column: str = "page_id",
    url: str = "url",
    payload: str = "html",
    compress: bool = True,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one record per row to `.warc.gz` (one gzip member per record) or `.warc` files in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest id becomes a response
    record, and the others become revisit records that keep its HTTP headers and digest. All other rows become
    responses. Payloads may be UTF-8 text or binary of any length, and null is written as empty. A null or empty URL
    becomes `about:blank`, and characters that are invalid in a URI are percent-encoded. Duplicate rows produce duplicate
    records. A row with a null id becomes a response that is never referenced. Empty input produces no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    # The text sink writes each row's bytes unchanged and appends a separator, which restores the record's last byte.
    @F.arrow_udf("binary")
    def serialise_without_last_byte(*columns: pa.Array) -> pa.Array:
        records = (
            _build_page_record(*row, date)
            for row in zip(*map(values, columns), strict=True)
        )
        units = map(_gzip_with_trailing_zero, records) if compress else records
        return pa.array([unit[:-1] for unit in units], pa.binary())

    content = F.coalesce(column(payload).cast("binary"), F.lit(b""))
    captures = pages.select(
        column(id_column).alias("id"),
        text_column(url).alias("url"),
        content.alias("payload"),
    )
    line = serialise_without_last_byte(
        text_column("id"), "url", "payload", text_column("refers_to")
    ).cast("string")
    writer = _mark_revisits(captures, min_revisit_bytes).select(line).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0" if compress else "\n"
    )
    file_system = FileSystem(pages.sparkSession, output_dir)
    extension = ".warc.gz" if compress else ".warc"
    for name in file_system.names(output_dir):
        file_system.move(
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}{extension}",
        )


def _open(uri: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    file_system, path = pyarrow.fs.FileSystem.from_uri(
        uri.replace("s3a://", "s3://", 1)
    )
    return io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES)


def _entry(uri: str, result: Record | Gap) -> dict:
    entry = {"file": uri, **result._asdict()}
    if isinstance(result, Gap):
        return entry
    return entry | {
        "record_type": result.fields["warc-type"],
        "target_uri": result.fields.get("warc-target-uri"),
        "http_head": result.http_head.decode("latin-1"),
        "payload_digest": digest_to_hex(result.fields.get("warc-payload-digest")),
    }


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    max_unit_bytes: int = MAX_UNIT_BYTES,
    max_loaded_file_bytes: int = MAX_LOADED_FILE_BYTES,
) -> DataFrame:
    """Read valid records and gaps (unreadable byte ranges) from one archive or all files under a directory.

    Every row has a `file`, plus an `offset` and `length` in bytes. For a gap, `fault` is the first error encountered:
    `no_record_start`, `bad_gzip`, `bad_header`, `bad_length`, `bad_digest`, `truncated`, or `oversized` for a record or
    gzip member larger than `max_unit_bytes`. A record has a null `fault`, its `record_type`, `target_uri`, all `fields`
    keyed by lowercase name, the `http_head`, the stored `payload` and the declared `payload_digest` in hex. Compressed
    and uncompressed records may be mixed. An empty file or directory produces no rows.

    Spark loads files of up to `max_loaded_file_bytes`. Larger ones are streamed through PyArrow's file systems.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, n_bytes = [], 0
        for file_row in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            uri, size, content = (scalar.as_py() for scalar in file_row)
            with _open(uri, content) as stream:
                for result in recover_records(stream, size, max_unit_bytes):
                    entries.append(_entry(uri, result))
                    n_bytes += (
                        len(entries[-1].get("payload", b"")) + _ENTRY_OVERHEAD_BYTES
                    )
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                        entries, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(path))
    )
    is_small = F.col("length") <= max_loaded_file_bytes
    small_files = files.where(is_small).select(
        "_metadata.file_path", "length", "content"
    )
    large_files = files.where(~is_small).select(
        "_metadata.file_path", "length", F.lit(None).cast("binary")
    )
    return small_files.union(large_files).mapInArrow(
        parse_files, from_arrow_schema(_ENTRY_SCHEMA)
    )


def recover_archives(
    spark: SparkSession, path: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Convert archives to a new Parquet directory in one pass and return the recovered records and quarantined gaps."""
    entries = read_warc(spark, path).withColumn(
        "status", F.expr("if(fault IS NULL, 'recovered', 'quarantined')")
    )
    entries.write.parquet(output_dir, partitionBy="status")
    stored = spark.read.schema(entries.schema).parquet(escape_glob(output_dir))
    gaps = stored.where("status = 'quarantined'").select(
        "file", "offset", "length", "fault"
    )
    return stored.where("status = 'recovered'").drop("status", "fault"), gaps
