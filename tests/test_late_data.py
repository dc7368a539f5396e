"""Tests that late-arriving data for an already loaded date is merged or reported, never silently dropped."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from snapsync import Delivery, FeedSpec, Store
from snapsync.film import RATINGS
from snapsync.plans.batches import upsert_batches
from snapsync.plans.catch_up import RUNS_TABLE, CatchUpTable, catch_up
from snapsync.session import create_local_df
from snapsync.sources.archive import Archive
from snapsync.sources.store import StoredTable
from snapsync.streaming.tables import watch_landing
from tests.support import (
    WEEKS,
    landing_folder_path,
    collect_sorted,
    make_snapshot,
    write_archive,
    write_dump,
)

FEED = FeedSpec((RATINGS,))


def make_delivery(spark, week, **votes):
    rows = [(tconst, None, n_votes) for tconst, n_votes in votes.items()]
    return Delivery(WEEKS[week], {RATINGS.name: make_snapshot(spark, RATINGS, rows)})


def read_stored_votes(store):
    return dict(collect_sorted(store.read(RATINGS.name), "tconst", "numvotes"))


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_watch_landing_loads_late_part_file_on_next_run(store, tmp_path, order):
    parts = [["tconst\tnumVotes", "tt1\t1", "\\N\t0"], ["tt2\t2", "tt1\t3"]]
    for part_index in order:
        folder = (
            landing_folder_path(tmp_path / "landing", 0)
            / f"file_name={RATINGS.file_name}"
        )
        write_dump(folder, f"part-{part_index}.gz", parts[part_index])
        watch_landing(str(tmp_path / "landing"), store, [RATINGS])
    assert read_stored_votes(store) == {"tt1": "3", "tt2": "2"}
    assert collect_sorted(
        store.read(f"quarantine/{RATINGS.name}"), "line_no", "line_text"
    ) == [(3, "\\N\t0")]


def test_upserting_late_rows_for_any_date_matches_single_run(spark):
    early_rows = [
        ("a", "1", 0, 8),
        ("a", "1", 2, 8),
        ("b", "1", 2, 8),
        ("c", "1", 1, 8),
    ]
    late_rows = [
        ("new", "1", 2, 9),
        ("a", "2", 1, 8),
        ("b", "2", 2, 9),
        ("c", "2", 1, 7),
    ]

    def upsert(store, rows):
        records = [
            (key, None, votes, WEEKS[week], hour) for key, votes, week, hour in rows
        ]
        events = create_local_df(spark, records, f"{RATINGS.ddl()}, day date, hour int")
        return upsert_batches(store, RATINGS, events, "day", ["hour"]).read()

    store = Store(spark)
    upsert(store, early_rows)
    incremental_df = upsert(store, late_rows)
    assert collect_sorted(incremental_df) == collect_sorted(
        upsert(Store(spark), early_rows + late_rows)
    )
    expected = [("a", "1", 3), ("b", "2", 1), ("c", "1", 1), ("new", "1", 1)]
    assert collect_sorted(incremental_df, "tconst", "numvotes", "n_writes") == expected


def test_catch_up_keeps_newer_data_and_processes_each_row_once(spark, store, tmp_path):
    rows = [(0, 1, "a", None, "1"), (2, 2, "a", None, "1"), (2, 2, "", None, "1")]
    rows += [(1, 30, "a", None, "7"), (1, 30, "b", None, "7")]
    lines = Archive(spark, write_archive(tmp_path, RATINGS, rows)).lines(RATINGS)
    catch_up(
        store,
        FEED,
        {RATINGS.name: lines.filter(F.to_date("landed_at") == WEEKS[0])},
        WEEKS[2],
    )
    catch_up(store, FEED, {RATINGS.name: lines}, WEEKS[3])
    table = CatchUpTable(store, RATINGS)
    version = table.table.version
    catch_up(store, FEED, {RATINGS.name: lines}, WEEKS[4])
    assert table.table.version == version and table.quarantine.table.read().count() == 1
    assert collect_sorted(
        table.read(), "tconst", "numvotes", "n_writes", "n_outdated"
    ) == [("a", "1", 1, 1), ("b", "7", 1, 0)]
    runs = collect_sorted(store.read(RUNS_TABLE).drop("table_name"))
    assert runs == [(WEEKS[2], 3, 0, 1), (WEEKS[3], 2, 1, 1), (WEEKS[4], 0, 0, 0)]

    backdated = lines.limit(1).withColumn(
        "landed_at", F.lit(str(datetime(2025, 1, 1))).cast("timestamp_ntz")
    )
    with pytest.raises(ValueError, match="precede the last run"):
        catch_up(store, FEED, {RATINGS.name: lines.union(backdated)}, WEEKS[4])


def make_catch_up_runner(spark, store, folder, rows):
    """Archive `rows` and return a function that runs `catch_up` on the first `n_rows` of them."""
    lines = Archive(spark, write_archive(folder, RATINGS, rows)).lines(RATINGS)
    line_ids = [line_id for (line_id,) in collect_sorted(lines, "line_id")]

    def run(n_rows):
        catch_up(
            store,
            FEED,
            {RATINGS.name: lines.filter(F.col("line_id") <= line_ids[n_rows - 1])},
            WEEKS[4],
        )

    return run


def read_catch_up_rows(store):
    return collect_sorted(
        CatchUpTable(store, RATINGS).read(),
        "tconst",
        "numvotes",
        "n_writes",
        "n_outdated",
    )


def test_catch_up_classifies_rows_without_scanning_target_table(
    spark, store, tmp_path, monkeypatch
):
    rows = [(2, 1, "a", None, "1"), (3, 1, "b", None, "1"), (3, 1, "c", None, "1")]
    rows += [(week, 2, "a", None, "2") for week in (0, 0, 1, 2)] + [
        (4, 2, "b", None, "1")
    ]
    run = make_catch_up_runner(spark, store, tmp_path, rows)
    original_scan = StoredTable._scan
    scanned_paths = set()

    def scan_spy(table, head, parts):
        scanned_paths.update(table.path for _ in parts)
        return original_scan(table, head, parts)

    monkeypatch.setattr(StoredTable, "_scan", scan_spy)
    run(3)
    run(8)
    assert scanned_paths == {CatchUpTable(store, RATINGS).positions.path}
    assert read_catch_up_rows(store) == [
        ("a", "2", 2, 3),
        ("b", "1", 1, 0),
        ("c", "1", 1, 0),
    ]


def test_catch_up_can_revert_change_from_partially_failed_run(
    spark, store, tmp_path, monkeypatch
):
    rows = [
        (0, 1, "a", None, "1"),
        (1, 2, "a", None, "2"),
        (1, 2, "b", None, "2"),
        (2, 3, "a", None, "1"),
    ]
    run = make_catch_up_runner(spark, store, tmp_path, rows)
    run(1)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(StoredTable, "commit_rewrite")
        run(3)
    assert read_stored_votes(store) == {"a": "2", "b": "2"}
    run(4)
    assert read_catch_up_rows(store) == [("a", "1", 3, 0), ("b", "2", 1, 0)]


def test_catch_up_resumes_from_positions_stored_without_hashes(spark, store, tmp_path):
    rows = [(1, 1, "a", None, "1"), (0, 2, "a", None, "2"), (2, 2, "a", None, "1")]
    run = make_catch_up_runner(spark, store, tmp_path, rows)
    run(1)
    positions = CatchUpTable(store, RATINGS).positions
    positions.rewrite(
        positions.lookup(["snapshot_date", "line_no", "n_outdated"]), table_version=None
    )
    run(3)
    assert read_catch_up_rows(store) == [("a", "1", 1, 1)]
