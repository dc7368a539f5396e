import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from snapsync.llm.queries import document_shards
from snapsync.llm.sharding import (
    assign_shards,
    equal_shards,
    plan_rebalance,
    rendezvous_hash,
    write_shards,
)
from snapsync.session import create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights_regardless_of_key_type(spark):
    weights = {0: 1.0, 3: 2.0, 7: 5.0}
    keys_df = spark.range(40_000).selectExpr("id", "string(id) AS spelled")
    shards = keys_df.select(
        rendezvous_hash("id", weights), rendezvous_hash("spelled", weights)
    ).collect()
    expected = {
        (shard, shard): pytest.approx(5000 * weight, rel=0.05)
        for shard, weight in weights.items()
    }
    assert Counter(map(tuple, shards)) == expected


def test_rebalance_moves_rows_only_to_or_from_changed_shard(spark):
    def plan_moves(weights):
        return collect_sorted(
            plan_rebalance(spark.range(22_000), equal_shards(10), weights, key="id"),
            "from_shard",
            "to_shard",
        )

    scale_out = plan_moves(equal_shards(11))
    scale_in = plan_moves(equal_shards(9))
    reweight = plan_moves(equal_shards(10) | {4: 2.0})
    assert {target for _, target in scale_out} == {10} and len(
        scale_out
    ) == pytest.approx(2000, rel=0.08)
    assert {source for source, _ in scale_in} == {9} and len(scale_in) == pytest.approx(
        2200, rel=0.08
    )
    assert {target for _, target in reweight} == {4}


def test_slots_are_independent_of_slice_size_and_partitioning_with_skewed_key(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS source"
    )
    options = {"weights": equal_shards(5), "key": "source", "id_column": "id"}
    baseline = collect_sorted(
        assign_shards(skewed_df, **options), "id", "shard", "slot"
    )
    assert (
        collect_sorted(
            assign_shards(skewed_df.repartition(3), rows_per_slice=20, **options),
            "id",
            "shard",
            "slot",
        )
        == baseline
    )
    assert len({shard for row_id, shard, _ in baseline if row_id % 3 == 0}) == 1
    assert_contiguous_slots(row[1:] for row in baseline)


def test_writes_all_edge_case_rows(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, "b"),
        (1, None),
        (2, ""),
        (3, "long " * 400_000),
        (4, "twice"),
        (4, "twice"),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").withColumn(
            "shard", F.lit("")
        )
    )
    written_df = write_shards(docs_df, str(tmp_path / "shards"), equal_shards(3))
    assert collect_sorted(written_df, "doc_id", "text") == rows
    assert_contiguous_slots(collect_sorted(written_df, "shard", "slot"))
    assert_conflicting_columns_preserved(written_df)
    assert write_shards(
        documents(spark, []), str(tmp_path / "none"), equal_shards(3)
    ).isEmpty()


@pytest.mark.parametrize("weights", [{}, {0: 0.0}, {0: 1.0, 1: float("inf")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="positive"):
        rendezvous_hash("doc_id", weights)


def test_report_matches_shard_contents(spark, catalogue):
    report = collect_by_id(document_shards(spark, catalogue))
    docs = table(catalogue, "documents")
    assert len(report) == len(docs) and {
        row["shard"] for row in report.values()
    } == set(range(40))
    assert_contiguous_slots((row["shard"], row["slot"]) for row in report.values())
    for doc in docs:
        row, content = report[doc["doc_id"]], (doc["text"] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(content) + 16,
            zlib.crc32(content),
            "key",
        )
        assert row["grown_shard"] in (row["shard"], 40)
