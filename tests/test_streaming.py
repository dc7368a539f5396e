"""Test that streaming results are unaffected by restarts, replays and micro-batch boundaries."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from snapsync.film import RATINGS, TITLES
from snapsync.jobs.streams import stream_upsert
from snapsync.scratch import materialize
from snapsync.session import run_concurrently
from snapsync.sources.archive import Archive
from snapsync.sources.store import StoredTable
from snapsync.streaming.arrivals import run_metrics_stream, join_streams
from snapsync.streaming.changes import changes_stream, history_stream
from snapsync.streaming.replay import ReplaySource, read_arrival_stream
from snapsync.streaming.runner import run_available_now, for_each_batch
from snapsync.streaming.tables import upsert_stream, watch_landing
from tests.support import (
    WEEKS,
    landing_folder_path,
    get_executed_plan,
    collect_sorted,
    settings,
    write_archive,
    write_dump,
)

# (week, arrival hour, *column values). The last two rows arrive late: one splits a history version and one merges two.
ARRIVALS = [
    (0, 1, "tt1", "5.0", "1"),
    (0, 2, "tt2", "5.0", "1"),
    (2, 400, "tt1", "5.0", "1"),
    (2, 401, "tt2", "6.0", "2"),
    (1, 500, "tt1", "7.0", "1"),
    (0, 500, "tt2", "6.0", "2"),
]


def make_replay_stream(spark, archive_dir, spec, rows, n_batches):
    source = ReplaySource(
        Archive(spark, write_archive(archive_dir, spec, rows)), spec, n_batches
    )
    source.deliver(1)
    return source.stream


def write_source_file(base_dir, spec, file_name, rows):
    """Write rows to a new file in the table's directory under `source`."""
    (base_dir / "source" / spec.name).mkdir(parents=True, exist_ok=True)
    Path(write_archive(base_dir, spec, rows), f"{spec.name}.parquet").rename(
        base_dir / "source" / spec.name / file_name
    )


@pytest.mark.parametrize(
    ("run", "columns", "expected"),
    [
        (upsert_stream, RATINGS.columns, [("tt1", "7.0", "1"), ("tt2", "6.0", "2")]),
        (
            changes_stream,
            ("tconst", "change_no", "averagerating"),
            [
                ("tt1", 1, "5.0"),
                ("tt1", 2, "7.0"),
                ("tt2", 1, "5.0"),
                ("tt2", 2, "6.0"),
            ],
        ),
        (
            history_stream,
            ("tconst", "valid_from", "valid_to", "averagerating"),
            [
                ("tt1", WEEKS[0], WEEKS[1], "5.0"),
                ("tt1", WEEKS[1], WEEKS[2], "7.0"),
                ("tt1", WEEKS[2], None, "5.0"),
                ("tt2", WEEKS[0], None, "6.0"),
            ],
        ),
        (
            lambda stream, store, spec: run_metrics_stream({spec: stream}, store),
            ("n_rows", "n_late"),
            [(1, 0)] * 4 + [(2, 2)],
        ),
    ],
)
def test_recovery_from_crash_between_write_and_checkpoint_is_idempotent(
    spark, store, tmp_path, monkeypatch, run, columns, expected
):
    stream = make_replay_stream(spark, tmp_path, RATINGS, ARRIVALS, n_batches=3)
    original_commit = StoredTable._commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredTable, "_commit", commit_and_crash)
        run(stream, store, RATINGS)
    assert collect_sorted(run(stream, store, RATINGS), *columns) == expected
    assert len(list(Path(store.root).glob("progress/*/commits/[0-9]"))) == 3


def test_micro_batches_use_adaptive_execution_to_handle_skew(spark, store, tmp_path):
    plans = []
    stream = make_replay_stream(spark, tmp_path, RATINGS, ARRIVALS, n_batches=1)
    run_available_now(
        for_each_batch(
            stream, lambda df, _: plans.append(get_executed_plan(df.distinct()))
        ),
        store,
        "plans",
    )
    assert "AdaptiveSparkPlan" in plans[0]


def test_change_log_handles_key_spanning_many_partitions(spark, store, tmp_path):
    rows = [(0, hour, "tt1", "5.0", str(hour // 3 % 2)) for hour in range(900)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        changes_df = changes_stream(
            make_replay_stream(spark, tmp_path, RATINGS, rows, n_batches=2),
            store,
            RATINGS,
        )
    assert collect_sorted(changes_df, "change_no", "line_id") == [
        (n + 1, 10 + 9 * n) for n in range(300)
    ]


def test_stream_join_handles_skewed_keys_and_evicts_expired_state(
    spark, store, tmp_path
):
    # The session time zone has a daylight saving time transition between hours 160 and 184.
    titles = [(0, hour, "tt1", *[None] * 8) for hour in (0, 1, 160, 300, 900, 901)]
    ratings = [(0, hour, "tt1", "5.0", "1") for hour in (24, 25, 184, 185, 899, 999)]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        rows_by_spec = {TITLES: titles, RATINGS: ratings}
        streams = {
            spec: make_replay_stream(spark, tmp_path, spec, rows, n_batches=3)
            for spec, rows in rows_by_spec.items()
        }
        joined_df = join_streams(
            streams, store, 24, {TITLES: ["tt1"], RATINGS: ["tt1"]}, state_partitions=2
        )
    expected = [
        (t, r)
        for t in range(6)
        for r in range(6)
        if abs(titles[t][1] - ratings[r][1]) <= 24
    ]
    line_ids = collect_sorted(
        joined_df, f"{TITLES.name}_line_id", f"{RATINGS.name}_line_id"
    )
    assert line_ids == [(10 + 3 * t, 10 + 3 * r) for t, r in expected]

    [checkpoint_dir] = Path(store.root, "progress").iterdir()
    left_state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(str(checkpoint_dir))
    )
    assert collect_sorted(
        left_state_df.select(f"value.{TITLES.name}_line_id").distinct()
    ) == [(22,), (25,)]


def test_stream_join_raises_on_rows_behind_watermark(spark, store, tmp_path):
    def write_and_join(file_name, hour):
        for spec, values in ((TITLES, [None] * 8), (RATINGS, ["5.0", "1"])):
            write_source_file(tmp_path, spec, file_name, [(0, hour, "tt1", *values)])
        streams = {
            spec: read_arrival_stream(spark, f"{tmp_path}/source/{spec.name}", spec, 1)
            for spec in (TITLES, RATINGS)
        }
        return join_streams(streams, store, 24, state_partitions=1)

    assert write_and_join("first", 900).count() == 1
    with pytest.raises(RuntimeError, match="out of order"):
        write_and_join("second", 1)


def test_job_resumes_from_existing_store_and_processes_only_new_files(
    spark, store, tmp_path
):
    for file_name, rows in (("first", ARRIVALS[:2]), ("second", ARRIVALS[4:5])):
        write_source_file(tmp_path, RATINGS, file_name, rows)
        result_df = stream_upsert(spark, "unused", store.root, str(tmp_path / "source"))
    assert collect_sorted(result_df) == [("tt1", "7.0", "1"), ("tt2", "5.0", "1")]
    assert [part.n_rows for part in store.table(RATINGS.name).head.parts] == [2, 1]


def test_backfill_into_existing_store_is_idempotent(spark, store, tmp_path):
    first_result = collect_sorted(
        stream_upsert(spark, write_archive(tmp_path, RATINGS, ARRIVALS[:2]), store.root)
    )
    version = store.table(RATINGS.name).version
    assert (
        collect_sorted(stream_upsert(spark, str(tmp_path), store.root)) == first_result
    )
    assert store.table(RATINGS.name).version == version
    with pytest.raises(ValueError, match="archive has changed"):
        stream_upsert(spark, write_archive(tmp_path, RATINGS, ARRIVALS), store.root)


def test_micro_batch_cleans_up_scratch_files(spark, store, tmp_path):
    files = []

    def materialize_batch(batch_df, _):
        files.extend(
            *run_concurrently(
                spark, lambda df: materialize(df).inputFiles(), [batch_df]
            )
        )

    run_available_now(
        for_each_batch(
            make_replay_stream(spark, tmp_path, RATINGS, ARRIVALS, n_batches=1),
            materialize_batch,
        ),
        store,
        "spill",
    )
    assert files and not any(Path(urlparse(file).path).exists() for file in files)


def test_late_file_does_not_overwrite_newer_data(store, tmp_path):
    landing_dir = tmp_path / "landing [new]"
    header = "tconst\taverageRating\tnumVotes"
    write_dump(
        landing_folder_path(landing_dir, 0), RATINGS.file_name, [header, "tt1\t1.0\t1"]
    )
    write_dump(
        landing_folder_path(landing_dir, 2),
        RATINGS.file_name,
        [header, "tt1\t1.0\t1", "\\N\t3.0\t3"],
    )
    watch_landing(str(landing_dir), store, [RATINGS], files_per_batch=1)
    write_dump(
        landing_folder_path(landing_dir, 1),
        RATINGS.file_name,
        [header, "tt1\t2.0\t2", "tt2\t2.0\t2"],
    )
    watch_landing(str(landing_dir), store, [RATINGS], files_per_batch=1)
    assert collect_sorted(
        store.read(RATINGS.name), "tconst", "numvotes", "snapshot_date"
    ) == [
        ("tt1", "1", WEEKS[2]),
        ("tt2", "2", WEEKS[1]),
    ]
    assert collect_sorted(
        store.read(f"quarantine/{RATINGS.name}"), "snapshot_date", "line_no"
    ) == [(WEEKS[2], 3)]
