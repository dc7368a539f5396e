"""Tests for WARC reading, writing and recovery, using synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
import io
import random

import pytest

from snapsync.llm.queries import WARC_ROUND_TRIP_SQL, warc_round_trip
from snapsync.llm.warc import (
    _gzip_with_trailing_zero,
    read_warc,
    recover_archives,
    write_warc,
)
from snapsync.llm.warc_format import (
    Gap,
    Record,
    digest_to_hex,
    compute_labelled_digest,
    serialise_record,
    recover_records,
)
from snapsync.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted, run_sql

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2025-03-02T00:00:00Z",
}
PAYLOADS = [b"first " * 9, b"second\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08", b"third"]


def units(compress):
    records = [serialise_record(FIELDS, payload) for payload in PAYLOADS]
    return (
        [gzip.compress(record, mtime=0) for record in records] if compress else records
    )


def recover_payloads_and_gaps(content, **options):
    """Return a file's recovered payloads and gaps, asserting that the records and gaps cover every byte."""
    entries = list(recover_records(io.BytesIO(content), len(content), **options))
    assert [0, *(entry.offset + entry.length for entry in entries)] == [
        *(entry.offset for entry in entries),
        len(content),
    ]
    return [entry.payload if isinstance(entry, Record) else entry for entry in entries]


@pytest.mark.parametrize("compress", [True, False])
def test_corruption_at_any_byte_does_not_affect_adjacent_records(compress):
    first, second, third = units(compress)
    assert recover_payloads_and_gaps(first + second + third) == PAYLOADS
    for offset in range(1, len(second)):
        corrupted = (
            second[:offset] + bytes([second[offset] ^ 0x55]) + second[offset + 1 :]
        )
        before, middle, after = recover_payloads_and_gaps(first + corrupted + third)
        assert [before, after] == PAYLOADS[::2] and (
            isinstance(middle, Gap) or middle == PAYLOADS[1]
        )
        before, gap, after = recover_payloads_and_gaps(first + second[:offset] + third)
        assert [before, after] == PAYLOADS[::2] and gap[:2] == (len(first), offset)


def test_gaps_report_failure_reason():
    uncompressed = units(False)[0]
    member = units(True)[0]
    cases = {
        "no_record_start": random.Random(6).randbytes(8190),
        "bad_gzip": member[:-8] + bytes(8),
        "bad_header": uncompressed.replace(b"WARC-Date", b"WARC Date"),
        "bad_length": uncompressed.replace(b"Length: 54", b"Length: 50"),
        "bad_digest": uncompressed.replace(b"first", b"frist"),
        "oversized": gzip.compress(bytes(10_000)),
    }
    for reason, content in cases.items():
        recovered = recover_payloads_and_gaps(
            content + member + uncompressed, max_unit_bytes=5000
        )
        assert recovered == [Gap(0, len(content), reason), PAYLOADS[0], PAYLOADS[0]]
    assert recover_payloads_and_gaps(member + member[:-3]) == [
        PAYLOADS[0],
        Gap(len(member), len(member) - 3, "truncated"),
    ]
    assert recover_payloads_and_gaps(b"") == []


def test_supports_whole_file_gzip_folded_headers_and_hex_digests():
    archive = gzip.compress(
        b"".join(units(False)).replace(
            b"resource\r\n", b"resource\r\nNote: folded\r\n\tline\r\n"
        )
    )
    records = list(recover_records(io.BytesIO(archive), len(archive)))
    assert [record.payload for record in records] == PAYLOADS and records[0].fields[
        "note"
    ] == "folded line"
    digest = hashlib.sha1(b"x").hexdigest()
    assert (
        digest_to_hex(compute_labelled_digest(b"x"))
        == digest_to_hex(f"SHA1:{digest.upper()}")
        == digest
    )


def test_large_gzip_member_ends_with_zero_byte():
    member = _gzip_with_trailing_zero(serialise_record(FIELDS, bytes(1 << 24)))
    assert member[-1] == 0 and [
        len(record.payload)
        for record in recover_records(io.BytesIO(member), len(member))
    ] == [1 << 24]


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path, compress):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>\r\n\r\n\0😀</p>" * 100_000
    responses = [
        (9, "http://a.example/ü b\r\n", large_html),
        (None, None, large_html),
        (4, "", small_html),
        (5, "u", small_html),
    ]
    responses += [(6, None, None), (7, "u", ""), (8, "u", huge_html)]
    revisits = [(1, "u", large_html), (2, "u", large_html), (2, "u", large_html)]
    pages = create_local_df(
        spark, responses + revisits, "page_id bigint, url string, html string"
    ).coalesce(2)
    output_dir = tmp_path / "warc [1]"
    write_warc(
        with_conflicting_columns(pages),
        str(output_dir),
        compress=compress,
        records_per_file=3,
    )
    files = list(output_dir.glob("*.warc.gz" if compress else "*.warc"))
    content = b"".join(
        (gzip.decompress if compress else bytes)(file.read_bytes()) for file in files
    )
    assert (
        len(files) >= 4
        and content.count(b"WARC/1.1\r\n") == 10
        and content.count(large_html.encode()) == 2
    )
    expected = [
        (str(page_id), "response", None, (html or "").encode())
        for page_id, _, html in responses
    ]
    expected += [(str(page_id), "revisit", "9", b"") for page_id, *_ in revisits]
    for max_loaded_file_bytes in (0, 1 << 30):
        rows = read_warc(
            spark, str(output_dir), max_loaded_file_bytes=max_loaded_file_bytes
        ).collect()
        pages = [
            (
                str(row.fields.get("warc-page-id")),
                row.fields.get("warc-refers-to-page-id"),
            )
            for row in rows
        ]
        actual = [
            (page_id, row.record_type, refers_to, row.payload)
            for row, (page_id, refers_to) in zip(rows, pages, strict=True)
        ]
        assert sorted(actual) == sorted(expected)
        assert {row.target_uri for row in rows} == {
            "u",
            "about:blank",
            "http://a.example/%C3%BC%20b%0D%0A",
        }
        assert (
            sum(
                row.payload_digest == hashlib.sha1(large_html.encode()).hexdigest()
                for row in rows
            )
            == 5
        )


def test_recovery_keeps_valid_records_and_reports_gaps(spark, tmp_path):
    first, second, third = units(True)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(first + second[:40] + third)
    (tmp_path / "in" / "empty.warc").touch()
    records_df, gaps_df = recover_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert collect_sorted(records_df, "offset", "payload") == [
        (0, PAYLOADS[0]),
        (len(first) + 40, PAYLOADS[2]),
    ]
    assert [(gap.file[-9:], gap.offset, gap.length) for gap in gaps_df.collect()] == [
        ("a.warc.gz", len(first), 40)
    ]


def test_handles_empty_input(spark, tmp_path):
    write_warc(
        create_local_df(spark, [], "page_id bigint, url string, html string"),
        str(tmp_path / "warc"),
    )
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()


def test_report_matches_reference_sql(spark, catalogue, tmp_path):
    pages_df = spark.read.parquet(f"{catalogue}/pages.parquet")
    duplicates_df = pages_df.selectExpr(
        "-1 - page_id", "url", "if(page_id % 9 = 0, NULL, html)"
    )
    pages_df.union(duplicates_df).write.parquet(str(tmp_path / "pages.parquet"))
    report = warc_round_trip(spark, str(tmp_path)).toArrow()
    assert_same_rows(report, run_sql(WARC_ROUND_TRIP_SQL, str(tmp_path)))
    assert set(report["record_type"].to_pylist()) == {"response", "revisit"}
