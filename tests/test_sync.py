from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from snapsync import Store, as_snapshot
from snapsync.film import CREWS, RATINGS
from snapsync.operators.clean import align_columns
from snapsync.plans.batches import upsert_batches
from snapsync.plans.table_sync import SyncedTable
from snapsync.session import create_local_df
from tests.support import WEEKS, digest, collect_sorted, make_snapshot

FIRST_SNAPSHOT_ROWS = [
    ("tt01", "5.7", "2000"),
    ("tt02", "\\N", ""),
    ("tt03", '"6.1', "NA"),
    ("tt04", "7.0", None),
]
FIRST_SNAPSHOT_ROWS += [("tt01", "5.8", "2001")]
SECOND_SNAPSHOT_ROWS = [
    ("tt01", "5.8", "2001"),
    ("tt02", "", "\\N"),
    ("tt03", "\\N", "9"),
    ("tt06", "8.0", "1"),
]


def load(table, rows, week, **options):
    return table.load(
        make_snapshot(table.table.spark, table.spec, rows), WEEKS[week], **options
    )


def title(tconst, genres):
    return (tconst, *[None] * 7, genres)


def test_only_new_and_changed_rows_are_written(store):
    ratings = SyncedTable(store, RATINGS).create()
    assert load(ratings, FIRST_SNAPSHOT_ROWS, 0).n_superseded == 1
    report = load(ratings, SECOND_SNAPSHOT_ROWS, 1)
    assert (
        report.n_inserted,
        report.n_updated,
        report.n_unchanged,
        report.n_stored,
    ) == (1, 1, 2, 5)
    assert ratings.table.head.parts[-1].n_rows == 2
    assert collect_sorted(ratings.table.read().drop("row_hash")) == [
        ("tt01", "5.8", "2001", WEEKS[0]),
        ("tt02", None, "", WEEKS[0]),
        ("tt03", None, "9", WEEKS[1]),
        ("tt04", "7.0", None, WEEKS[0]),
        ("tt06", "8.0", "1", WEEKS[1]),
    ]
    version = ratings.table.version
    assert load(ratings, SECOND_SNAPSHOT_ROWS, 1).n_unchanged == 4
    assert ratings.table.version == version and not ratings.table.unused_folders()


def test_invalid_rows_are_quarantined_or_fail_strict_load(store):
    ratings = SyncedTable(store, RATINGS).create()
    rows = [
        ("tt1", "1.0", "5"),
        ("\\N", "2.0", "5"),
        ("tt1", "123456789", None),
        ("🎬" * 12, "", ""),
    ]
    report = load(ratings, rows, 0, strict=True)
    assert (report.status, report.n_invalid, report.first_invalid_line) == (
        "refused",
        2,
        2,
    )
    assert ratings.table.read().isEmpty()
    load(ratings, rows, 0)
    assert collect_sorted(ratings.table.read(), "tconst", "averagerating") == [
        ("tt1", "1.0"),
        ("🎬" * 12, ""),
    ]
    assert collect_sorted(
        ratings.quarantine.table.read(), "line_no", "reason", "line_text"
    ) == [
        (2, "null_key:tconst", "\\N\t2.0\t5"),
        (3, "too_wide:averagerating", "tt1\t123456789\t\\N"),
    ]


CELL_STRATEGY = st.sampled_from([None, "", "\\N", "1", "2"])


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.sampled_from("abcA"), CELL_STRATEGY, CELL_STRATEGY), min_size=3
        ),
        min_size=3,
        max_size=3,
    )
)
def test_sync_matches_reference_model_with_hash_change_detection(spark, snapshots):
    ratings = SyncedTable(Store(spark), RATINGS).create()
    expected = {}
    for week, rows in enumerate(snapshots):
        load(ratings, rows, week)
        for key, row in {
            row[0]: tuple(None if value == "\\N" else value for value in row)
            for row in rows
        }.items():
            if key not in expected or digest(expected[key]) != digest(row):
                expected[key] = row
    assert collect_sorted(ratings.table.read(), *RATINGS.columns) == [
        expected[key] for key in sorted(expected)
    ]
    assert ratings.n_stored == len(expected)


def test_folded_keys_ignore_case_and_accents(store):
    ratings = SyncedTable(store, replace(RATINGS, folded_key=True)).create()
    load(ratings, [("café", "1.0", "1"), ("CAFE", "2.0", "2"), ("tea", "3.0", "3")], 0)
    assert load(ratings, [("Cafe\u0301", "4.0", "4")], 1).n_updated == 1
    assert collect_sorted(ratings.table.read(), "tconst", "numvotes") == [
        ("Cafe\u0301", "4"),
        ("tea", "3"),
    ]


def test_only_changed_rows_are_written_after_schema_migration(store):
    load(
        SyncedTable(store, CREWS.without("writers")).create(),
        [("tt1", "nm1"), ("tt2", "nm2")],
        0,
    )
    crews = SyncedTable(store, CREWS)
    with pytest.raises(ValueError, match="migrate"):
        crews.create()
    assert crews.migrate() and not crews.migrate()
    report = load(crews.create(), [("tt1", "nm1", "\\N"), ("tt2", "nm2", "nm3")], 1)
    assert (report.n_unchanged, report.n_updated, report.n_stored) == (1, 1, 2)


def test_align_columns_raises_on_missing_key_column(spark):
    assert collect_sorted(
        align_columns(
            spark.sql("SELECT 5 AS numVotes, 1 AS junk, 'tt1' AS tconst"), RATINGS
        )
    ) == [("tt1", None, "5")]
    with pytest.raises(ValueError, match="lacks the key"):
        align_columns(spark.sql("SELECT 5 AS numVotes"), RATINGS)


def test_task_retries_do_not_affect_rows_or_counts(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(0, 60_000, 1, 2).selectExpr(
        "id", "if(id < 10, NULL, concat('tt', id DIV 2)) AS tconst"
    )
    ratings = SyncedTable(store, RATINGS).create()
    report = ratings.load(
        as_snapshot(df.mapInArrow(fail_first_attempt, df.schema), RATINGS, "id"),
        WEEKS[0],
    )
    assert (report.n_read, report.n_invalid, report.n_superseded) == (
        60_000,
        10,
        29_995,
    )
    assert (ratings.table.read().count(), ratings.quarantine.table.read().count()) == (
        29_995,
        10,
    )


def test_incremental_batch_upsert_matches_single_run(spark, tmp_path):
    votes = {
        "a": ["1", "1", "2", "1"],
        "b": [None, "", "\\N", None],
        "c": ["1", "2", "2", "2"],
    }
    rows = [
        (key, None, value, WEEKS[week])
        for key, values in votes.items()
        for week, value in enumerate(values)
    ]
    batches_df = create_local_df(
        spark, [*rows, ("d", None, "1", WEEKS[3])], f"{RATINGS.ddl()}, day date"
    )

    def run_upsert(store_name, df):
        return upsert_batches(
            Store(spark, str(tmp_path / store_name)), RATINGS, df, "day", ["numvotes"]
        ).read()

    run_upsert("twice", batches_df.filter(F.col("day") <= WEEKS[1]))
    single_run_df = run_upsert("once", batches_df)
    assert collect_sorted(run_upsert("twice", batches_df)) == collect_sorted(
        single_run_df
    )
    assert collect_sorted(single_run_df, "tconst", "written_on", "n_writes") == [
        ("a", WEEKS[3], 3),
        ("b", WEEKS[0], 1),
        ("c", WEEKS[1], 2),
        ("d", WEEKS[3], 1),
    ]
