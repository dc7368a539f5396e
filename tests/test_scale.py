"""Tests for physical query plans and data skew handling."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snapsync.film import CREDITS, TITLES
from snapsync.jobs import lists
from snapsync.operators.joins import (
    TILE_COLUMNS,
    adaptive_skew_join,
    tile_groups,
    tiled_join,
)
from snapsync.operators.merge import detect_changes, fingerprint_rows
from snapsync.operators.sequences import (
    SLICE,
    add_row_numbers,
    slice_by_range,
    with_lag,
)
from snapsync.plans.table_sync import SyncedTable
from snapsync.sources.archive import Archive
from snapsync.sources.landing import DumpFiles, scan_folder
from snapsync.sources.tsv import read_deliveries, read_snapshot
from snapsync.spec import Field, TableSpec
from tests.support import (
    WEEKS,
    get_executed_plan,
    collect_sorted,
    settings,
    make_snapshot,
    write_dump,
)

# Simulate large inputs: disable auto-broadcast and partition coalescing, and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def skewed(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 30_000, 1, 8).selectExpr(
            "id", "if(id % 3 = 0, 0, id % 1000) AS k"
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(skewed, how):
    key_counts = skewed.groupBy("k").count()
    assert "skew=true" in get_executed_plan(
        adaptive_skew_join(skewed, key_counts, "k", how).groupBy("k").sum()
    )


def test_skew_join_does_not_broadcast_small_fact_table(spark):
    facts = spark.range(100).toDF("k")
    dimension = spark.range(50, 5000).toDF("k")
    joined = adaptive_skew_join(facts, dimension, "k")
    assert "BuildRight" in get_executed_plan(joined)
    assert collect_sorted(joined) == list(zip(range(50, 100)))


def test_tiled_join_bounds_tile_size_and_matches_plain_join(skewed):
    left = skewed.filter("id < 1500").toDF("a", "k")
    right = skewed.filter("id < 900").toDF("b", "k")
    for side in tile_groups(left, right, ["k"], ("a", "b"), tile_rows=100):
        assert (
            side.groupBy("k", *TILE_COLUMNS).count().agg(F.max("count")).first()[0]
            < 150
        )
    checksum = ("count(*)", "sum(hash(a, b))")
    tiled = tiled_join(left, right, ["k"], ("a", "b"), tile_rows=100)
    assert (
        tiled.selectExpr(*checksum).first()
        == left.join(right, "k").selectExpr(*checksum).first()
    )


def test_row_numbers_and_lag_match_window_functions(skewed):
    df = skewed.withColumn("v", F.expr("nullif(id % 4, 0)"))
    window = Window.partitionBy("k").orderBy("id")
    assert collect_sorted(
        add_row_numbers(df, ["k"], ["id"]), "id", "row_no"
    ) == collect_sorted(df.select("id", F.row_number().over(window)))
    sliced = slice_by_range(df, ["k", "id"])
    assert sliced.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 2500
    assert collect_sorted(
        with_lag(sliced, ["k"], "id", "v", "before"), "id", "before"
    ) == collect_sorted(df.select("id", F.lag("v").over(window)))


def test_snapshot_pushes_down_filter_and_partially_deduplicates_before_single_shuffle(
    spark, awkward
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            Archive(spark, awkward)
            .snapshot(TITLES, WEEKS[0])
            .select("tconst", "genres")
        )
    assert f"EqualTo(snapshot_date,{WEEKS[0]})" in plan
    assert "primarytitle" not in plan
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_merge_reads_only_keys_and_fingerprints_and_shuffles_each_side_once(
    spark, store, awkward
):
    stored = SyncedTable(store, CREDITS).create()
    for week in (0, 1):
        stored.load(
            make_snapshot(
                spark, CREDITS, [("tt1", "1", f"nm{week}", None, None, None)]
            ),
            WEEKS[week],
        )
    incoming = fingerprint_rows(Archive(spark, awkward).current(CREDITS), CREDITS)
    plan = get_executed_plan(
        detect_changes(incoming, stored.table.lookup(["row_hash"]), CREDITS.key)
    )
    assert "struct<tconst:string,ordering:string,row_hash:bigint,_version:int>" in plan
    assert plan.count("Exchange") == 2


def test_validation_splits_each_line_once(spark, store, awkward):
    snapshot = read_snapshot(
        DumpFiles.from_table(Archive(spark, awkward).table("feed_lines")), TITLES
    )
    assert (
        get_executed_plan(
            SyncedTable(store, TITLES).quarantine.sound_rows(snapshot)
        ).count("split(line_text")
        == 1
    )


def test_wide_table_loads_and_scan_uses_partition_pruning(spark, store, tmp_path):
    wide_spec = TableSpec("wide", tuple(Field(f"c{n}", 9) for n in range(40)), ("c0",))
    write_dump(
        tmp_path / "dumps",
        wide_spec.file_name,
        ["\t".join(wide_spec.columns), "\t".join("x" * 40)],
    )
    [delivery] = read_deliveries(
        scan_folder(spark, str(tmp_path / "dumps"), WEEKS[0]), [wide_spec]
    )
    assert (
        SyncedTable(store, wide_spec)
        .create()
        .load(delivery.snapshots["wide"], WEEKS[0])
        .n_inserted
        == 1
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(
            r"PartitionFilters: \[[^\]]*wide.tsv.gz",
            get_executed_plan(delivery.snapshots["wide"]),
        )
