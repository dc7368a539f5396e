"""Learn item embeddings from shared features using random projection over the item-feature graph.

Items are initialized with random sign vectors. Each pass aggregates item vectors into a direction per feature, then
aggregates those back into a direction per item, giving rare features more weight. After one pass, items are similar if
they share features; after two, also if their features co-occur with the same other features (see FastRP; Chen, Sultan,
Tian, Chen and Skiena, 2019).

Items are partitioned into blocks by row number, and a *link* lists the items in one block that have a given feature.
Vectors are shuffled once per link rather than once per item-feature pair: to the feature as the sum of the link's item
vectors, and back to the block as the feature's direction. Even a feature shared by a third of all items costs only one
vector per block. Block size grows with the input, up to what a task can hold, because each additional block splits
features into more links. The first pass only sums signs, so its sums are shuffled as counts of a few bits each.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from snapsync.functions.kernels import (
    compute_item_directions,
    group_edges_by_feature,
    to_vectors,
    with_feature_counts,
    with_feature_directions,
    with_item_counts,
    with_item_sums,
)
from snapsync.scratch import materialize, save
from snapsync.session import estimate_num_partitions

MAX_ITEMS_PER_BLOCK = 1 << 18
LINKS_PER_BUCKET = 32_768

_LINK_COUNTS_SCHEMA = (
    "block bigint, feature bigint, slots array<int>, counts array<bigint>"
)
_LINK_SUMS_SCHEMA = "block bigint, feature bigint, slots array<int>, sums array<float>, rest array<float>"


def learn_item_vectors(
    features: DataFrame, items: DataFrame | None = None
) -> DataFrame:
    """Compute a unit `vector`, keyed by `row_no`, for each item that shares a (`kind`, `feature`) pair with another.

    Each item has an `id`, which seeds its initial vector, and a `row_no` as assigned by `add_row_numbers`. Numbering
    affects performance but not the result: the more features adjacent rows share, the fewer links there are.
    Vectors have 64 dimensions. If given, `items` must be materialized with one row per `row_no`, and its columns are
    included in the result.
    """
    spark = features.sparkSession
    if items is None:
        features = materialize(features)
        items = features.select(F.col("row_no").cast("bigint")).distinct()
    max_row_no = items.agg(F.max("row_no")).first()[0] or 0
    n_blocks = max(
        spark.sparkContext.defaultParallelism, max_row_no // MAX_ITEMS_PER_BLOCK + 1
    )
    n_slots = max_row_no // n_blocks + 1

    def group_by_block(df: DataFrame) -> GroupedData:
        return (
            df.withColumn("task", F.col("block").cast("int"))
            .repartitionById(n_blocks, "task")
            .groupBy("task")
        )

    def compute_link_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = pa.Table.from_batches(batches)
        seeds = np.zeros(n_slots, np.int64)
        seeds[edges["slot"].to_numpy()] = edges["seed"].to_numpy()
        return (
            with_item_counts(links, seeds) for links in group_edges_by_feature(edges)
        )

    def compute_link_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        link_batches, directions = compute_item_directions(batches, n_slots)
        return (with_item_sums(links, directions) for links in link_batches)

    def attach_item_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        item_arrays = []

        def split_items_from_links(batch: pa.RecordBatch) -> pa.RecordBatch:
            item_arrays.append(
                batch["item"].take(np.flatnonzero(batch["item"].is_valid()))
            )
            return batch.filter(batch["item"].is_null())

        link_batches, directions = compute_item_directions(
            filter(len, map(split_items_from_links, batches)), n_slots
        )
        for item_batch in map(
            pa.RecordBatch.from_struct_array,
            filter(len, item_arrays) if link_batches else (),
        ):
            vectors = np.ascontiguousarray(
                directions[np.asarray(item_batch["row_no"]) % n_slots]
            )
            yield item_batch.append_column("vector", to_vectors(vectors)).filter(
                vectors.any(axis=1)
            )

    edges = features.selectExpr(
        f"row_no DIV {n_slots} AS block",
        f"int(row_no % {n_slots}) AS slot",
        "xxhash64(id) AS seed",
        "xxhash64(kind, feature) AS feature",
    )
    initial_links = save(
        group_by_block(edges).applyInArrow(compute_link_counts, _LINK_COUNTS_SCHEMA)
    )
    feature_degrees = initial_links.rows.groupBy("feature").agg(
        F.sum(F.size("slots")).alias("n_items")
    )
    max_degree = feature_degrees.agg(F.max("n_items")).first()[0] or 1
    bucket = F.pmod(
        "feature", F.lit(max(1, math.ceil(initial_links.n_rows / LINKS_PER_BUCKET)))
    )

    def aggregate_by_feature(
        partial_sums: DataFrame,
        combine: Callable[[pa.Table], pa.Table],
        result_ddl: str,
    ) -> DataFrame:
        schema = f"block bigint, feature bigint, slots array<int>, n_items bigint, {result_ddl}"
        buckets = partial_sums.withColumn("bucket", bucket).repartition(
            estimate_num_partitions(spark, initial_links.n_rows), "bucket"
        )
        links = buckets.groupBy("bucket").applyInArrow(combine, schema)
        return links.filter("n_items > 1").withColumn(
            "weight", F.expr(f"ln(1 + {max_degree} / n_items)")
        )

    feature_counts = aggregate_by_feature(
        initial_links.rows, with_feature_counts, "counts array<bigint>"
    )
    first_pass = group_by_block(feature_counts).applyInArrow(
        compute_link_sums, _LINK_SUMS_SCHEMA
    )
    feature_directions = aggregate_by_feature(
        first_pass, with_feature_directions, "vector array<float>"
    )
    # Co-locate items with their block's links to avoid shuffling the resulting vectors in a join.
    items_with_block = items.selectExpr(
        f"row_no DIV {n_slots} AS block", "struct(*) AS item"
    )
    links_and_items = feature_directions.drop("n_items").unionByName(
        items_with_block, allowMissingColumns=True
    )
    return group_by_block(links_and_items).applyInArrow(
        attach_item_vectors, f"{items.schema.toDDL()}, vector array<float>"
    )
