from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snapsync.scratch import CHECKPOINT_SETTING, materialize, get_checkpoint_dir
from snapsync.session import create_local_df
from snapsync.sources import store as store_module
from snapsync.sources.store import Layout, Store
from tests.support import get_executed_plan, collect_sorted, settings

SCHEMA = "k string, v int"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA)


@pytest.fixture
def table(store, pairs):
    table = store.table("t").create(SCHEMA, ["k"])
    table.upsert(pairs(("a", 1), ("b", 1)))
    return table


def test_upsert_writes_incrementally_with_snapshot_isolation(table, pairs, store):
    before_df, version = table.read(), table.version
    table.upsert(pairs(("b", None), ("c", 2)))
    table.upsert(pairs(("c", 3)))
    assert collect_sorted(before_df) == [("a", 1), ("b", 1)]
    assert (
        collect_sorted(store.read("t"))
        == collect_sorted(table.lookup(["v"]))
        == [("a", 1), ("b", None), ("c", 3)]
    )
    assert collect_sorted(table.read(since=version)) == [("b", None), ("c", 3)]
    assert collect_sorted(table.lookup(["v"], keys=pairs(("c", 0), ("z", 0)))) == [
        ("c", 3)
    ]
    assert [part.n_rows for part in table.head.parts] == [2, 2, 1]


def test_upsert_replaces_all_rows_of_a_key(table, pairs):
    table.upsert(pairs(("a", 5), ("a", 6), ("a", 7)))
    table.upsert(pairs(("a", 8), ("a", 9)))
    assert collect_sorted(table.read()) == [("a", 8), ("a", 9), ("b", 1)]


def test_empty_upsert_adds_no_files(table, pairs):
    files = sorted(Path(table.path).rglob("*"))
    assert table.upsert(pairs()) == 0
    assert sorted(Path(table.path).rglob("*")) == files


def test_failed_write_is_not_visible_to_readers(spark, table):
    failing_df = spark.range(8).selectExpr(
        "string(id) AS k", "if(id < 7, 1, raise_error('lost')) AS v"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(failing_df)
    assert collect_sorted(table.read()) == [("a", 1), ("b", 1)]


def test_replayed_batch_overwrites_previous_attempt(table, pairs):
    for value in (1, 2):
        table.append(pairs(("c", value)), batch="0002")
    assert collect_sorted(table.read().filter("k = 'c'")) == [("c", 2)]
    assert [table.has_applied(batch_id) for batch_id in ("0001", "0002", "0003")] == [
        True,
        True,
        False,
    ]


def test_finds_latest_commit_with_unrelated_files_and_glob_characters_in_path(
    spark, tmp_path, pairs
):
    store = Store(spark, str(tmp_path / "films [2025]"))
    for _ in range(11):
        store.table("t").reset(SCHEMA)
    store.table("t").append(pairs(("a", 1)))
    Path(store.root, "t", "_commits", "notes.txt").touch()
    assert (store.table("t").version, collect_sorted(store.read("t"))) == (
        12,
        [("a", 1)],
    )


def test_commit_detects_concurrent_write(table, pairs, store):
    part, _ = table.stage(pairs(("c", 1)))
    store.table("t").upsert(pairs(("d", 1)))
    with pytest.raises(RuntimeError, match="another writer"):
        table.commit_upsert(part)


def test_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="another declaration"):
        table.create("k string, v bigint", ["k"])
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.sql("SELECT 'c' AS k, 'text' AS v"))


def test_compaction_preserves_rows_versions_and_batch_metadata(
    table, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "MIN_ROWS_TO_COMPACT", 0)
    version = table.version
    table.upsert(pairs(("b", 2), ("c", 2)))
    assert len(table.head.parts) == 2
    table.upsert(pairs(("c", 3)), batch="7", mark=1)
    assert len(table.head.parts) == 1
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2), ("c", 3)]
    assert collect_sorted(table.read(since=version)) == [("b", 2), ("c", 3)]
    assert (table.head.last_batch, table.head.notes) == ("7", {"mark": 1})
    assert len(table.unused_folders()) == 3


def test_merges_only_small_appended_parts(table, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDED_PARTS", 2)
    base_rows = [(f"k{i}", 0) for i in range(9)]
    table.rewrite(pairs(*base_rows))
    table.append(pairs(("x", 1)))
    version = table.version
    table.append(pairs(("y", 2)))
    table.merge_small_parts()
    assert [part.n_rows for part in table.head.parts] == [9, 2]
    assert (
        collect_sorted(table.read()),
        collect_sorted(table.read(since=version)),
    ) == ([*base_rows, ("x", 1), ("y", 2)], [("y", 2)])


def test_lookup_pushes_down_key_range_and_avoids_shuffle(
    spark, table, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "MIN_ROWS_TO_PRUNE", 0)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(table.lookup(["v"], keys=pairs(("b", 0), ("c", 0))))
    assert (
        "GreaterThanOrEqual(k,b)" in plan
        and "LessThanOrEqual(k,c)" in plan
        and "hashpartitioning" not in plan
    )


def test_sorted_layout_range_partitions_files_and_splits_skewed_value(spark, store):
    skewed_df = spark.range(8000).selectExpr(
        "string(id) AS k", "int(if(id % 2 = 0, 0, id)) AS v"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stored_df = store.table("t").replace(skewed_df, ["k"], Layout(sort_by=["v"]))
    ranges = collect_sorted(
        stored_df.groupBy(F.input_file_name()).agg(
            F.min("v").alias("a"), F.max("v").alias("z")
        ),
        "a",
        "z",
    )
    assert all(
        previous[1] <= current[0]
        for previous, current in zip(ranges, ranges[1:], strict=False)
    )
    assert ranges.count((0, 0)) >= 3


def test_materialize_writes_to_shared_checkpoint_dir(spark, pairs):
    files = materialize(pairs(("a", 1))).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
