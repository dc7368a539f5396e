"""Tests for jobs with no SQL equivalent, checked against plain Python results or their error bounds."""

import math
from collections import Counter, defaultdict
from functools import reduce
from operator import xor
from pathlib import Path

from snapsync import Store
from snapsync.film import TABLES
from snapsync.jobs import catalog, files, quality, streams
from snapsync.jobs.sql import load_statement
from tests.support import query_rows, digest


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def replace_null_markers(raw_cells):
    return [None if cell == "\\N" else cell for cell in raw_cells]


def signed_digest(cells):
    return int.from_bytes(digest(cells), signed=True)


def get_latest_cells(table, data_dir):
    latest_filter = f"table_name = '{table}' AND snapshot_date = (SELECT max(snapshot_date) FROM {table})"
    return [
        cells
        for (cells,) in query_rows(
            f"SELECT filled FROM feed_rows WHERE {latest_filter}", data_dir
        )
    ]


def test_export_hashed_tsv(spark, data_dir, tmp_path):
    lines = Counter(
        "\t".join([digest(cells).hex(), *cells])
        for cells in get_latest_cells("title_basics", data_dir)
    )
    assert (
        dict(
            files.export_hashed_tsv(
                spark, data_dir, str(tmp_path), chunk_rows=40
            ).collect()
        )
        == lines
    )
    chunks = [
        path.read_bytes().decode().split("\n")[:-1]
        for path in Path(tmp_path).rglob("part-*")
    ]
    assert max(map(len, chunks)) == 40
    assert Counter(line for chunk in chunks for line in chunk) == lines


def test_load_staging(spark, data_dir):
    expected = Counter(
        (signed_digest(cells), *cells)
        for cells in get_latest_cells("title_principals", data_dir)
    )
    assert collect_multiset(files.load_staging(spark, data_dir)) == expected


def test_reconcile_checksums(spark, data_dir):
    stored_rows_sql = """
        SELECT DISTINCT ON (table_name, row_key) table_name, filled,
               snapshot_date = (SELECT max(snapshot_date) FROM calendar c WHERE c.table_name = r.table_name)
        FROM feed_rows r WHERE NOT keyless ORDER BY snapshot_date DESC, line_id DESC"""
    buckets = defaultdict(lambda: ([], []))
    for table, cells, is_latest in query_rows(stored_rows_sql, data_dir):
        for hashes in buckets[table, cells[0][-2:]][: 1 + is_latest]:
            hashes.append(signed_digest(cells))
    expected = Counter(
        (
            *bucket,
            len(target),
            len(source),
            reduce(xor, target, 0),
            reduce(xor, source, 0),
            target == source,
        )
        for bucket, (target, source) in buckets.items()
    )
    assert collect_multiset(quality.reconcile_checksums(spark, data_dir)) == expected


def test_stream_normalize_genres(spark, data_dir):
    rows = streams.stream_normalize_genres(spark, data_dir).collect()
    title_genres_sql = """
        SELECT DISTINCT tconst, token, genre_id FROM keyed_titles JOIN genre_tokens USING (line_id)
        LEFT JOIN known_genres ON genre_name = token WHERE length(token) <= 64"""
    assert Counter(row[:3] for row in rows) == Counter(
        query_rows(title_genres_sql, data_dir)
    )
    [(max_known_id,)] = query_rows("SELECT max(genre_id) FROM known_genres", data_dir)
    assert all(
        row.genre_id == row.known_id if row.known_id else row.genre_id > max_known_id
        for row in rows
    )
    name_id_pairs = {(row.genre_name, row.genre_id) for row in rows}
    assert (
        len(name_id_pairs)
        == len({row.genre_name for row in rows})
        == len({row.genre_id for row in rows})
    )


def test_approx_distinct_profile(spark, data_dir, tmp_path):
    cells_sql = "SELECT table_name, snapshot_date, lower(unnest(headers)), unnest(filled) FROM feed_rows"
    values = defaultdict(list)
    for *column, cell in query_rows(cells_sql, data_dir):
        values[tuple(column)] += [cell] if cell else []
    rows = quality.approx_distinct_profile(spark, data_dir, str(tmp_path)).collect()
    assert Counter(row[:3] for row in rows) == Counter(values.keys())
    for table, day, column, n_values, snapshot_estimate, cumulative_estimate in rows:
        cumulative_values = {
            v
            for (t, d, c), cells in values.items()
            if (t, c) == (table, column) and d <= day
            for v in cells
        }
        assert n_values == len(values[table, day, column])
        for estimate, exact in (
            (snapshot_estimate, len(set(values[table, day, column]))),
            (cumulative_estimate, len(cumulative_values)),
        ):
            assert abs(estimate - exact) <= min(exact, max(2, 0.05 * exact))

    sketches = Store(spark, str(tmp_path)).table("column_sketches")
    version = sketches.version
    quality.approx_distinct_profile(spark, data_dir, str(tmp_path))
    assert sketches.version == version


def test_approx_vote_quantiles(spark, data_dir):
    votes_sql = """
        SELECT snapshot_date, list_sort(list(numvotes::BIGINT)) FROM weekly_ratings
        WHERE regexp_full_match(numvotes, '[0-9]{1,9}') GROUP BY ALL"""
    sorted_votes = dict(query_rows(votes_sql, data_dir))
    rows = quality.approx_vote_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (day, pct) for day in sorted_votes for pct in (25, 50, 75, 90, 99)
    )
    for day, pct, n_titles, value in rows:
        assert n_titles == len(sorted_votes[day])
        ranks = [
            rank
            for rank, votes in enumerate(sorted_votes[day], start=1)
            if votes == value
        ]
        assert (
            min(abs(rank - pct / 100 * n_titles) for rank in ranks)
            <= 0.001 * n_titles + 1
        )


def test_approx_hot_keys(spark, data_dir):
    rows = quality.approx_hot_keys(spark, data_dir).collect()
    for table, column in (
        ("title_principals", "nconst"),
        ("title_episode", "parenttconst"),
    ):
        counts = Counter(
            v
            for (v,) in query_rows(
                f"SELECT {column} FROM {table} WHERE {column} NOT IN ('', '\\N')",
                data_dir,
            )
        )
        hot_keys = {row.hot_key: row for row in rows if row.column_name == column}
        assert {
            value for value, n in counts.items() if n >= 0.005 * counts.total()
        } <= hot_keys.keys()
        for value, row in hot_keys.items():
            assert row.n_total == counts.total()
            assert counts[value] >= 0.004 * row.n_total
            assert abs(row.n_estimated - counts[value]) <= 0.001 * row.n_total


def test_sample_catalog(spark, data_dir, tmp_path):
    actual = collect_multiset(catalog.sample_catalog(spark, data_dir, str(tmp_path)))
    sampled_keys = {key for _, key, reason in actual if reason == "drawn"}
    current_rows_sql = """
        SELECT DISTINCT ON (table_name, row_key) table_name, row_key, filled FROM feed_rows WHERE NOT keyless
        ORDER BY snapshot_date DESC, line_id DESC"""
    tables = defaultdict(dict)
    for table, key, cells in query_rows(current_rows_sql, data_dir):
        tables[table][key] = cells
    titles = tables.pop("title_basics")
    people = tables.pop("name_basics")
    assert sampled_keys <= titles.keys()
    assert abs(len(sampled_keys) - len(titles) / 10) <= 1.5 * math.sqrt(len(titles)) + 1

    details = [
        (table, key, cells)
        for table in tables
        for key, cells in tables[table].items()
        if cells[0] in sampled_keys
    ]
    parents = {
        cells[1] for table, _, cells in details if table == "title_episode"
    } & titles.keys() - sampled_keys
    credited_people = {
        cells[2] for table, _, cells in details if table == "title_principals"
    } & people.keys()
    assert actual == Counter(
        [("title_basics", key, "drawn") for key in sampled_keys]
        + [(table, key, "detail") for table, key, _ in details]
        + [("title_basics", key, "parent") for key in parents]
        + [("name_basics", key, "person") for key in credited_people]
    )
    for spec in TABLES:
        assert Store(spark, str(tmp_path)).read(f"sample/{spec.name}").columns[
            :-1
        ] == list(spec.columns)
