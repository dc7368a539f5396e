"""Exact Jaccard similarity self-join of documents on word shingles, using prefix filtering.

1. Count the shingles of all documents in a fixed-size hash table to get a global ordering, rarest first.
2. Compute the size, digest and prefix of each document's shingle set. Identical sets are deduplicated into one *node*.
3. Prune nodes whose prefixes share too few shingles with other nodes. Pack the rest into blocks of bounded size, sorted
   so that near-duplicates tend to share a block.
4. Join the prefixes to one summary row per shingle and block, applying the length and positional filters. This yields
   each node's candidate blocks without enumerating the pairs within a cluster.
5. Process each candidate pair of blocks as a *tile*: join their prefixes, apply the length, positional and suffix
   filters, verify the remaining pairs and return one row per node. Each pair is in only one tile and is verified once.
6. Merge the connected components found in the tiles.

When only the components are needed and near-duplicate clusters span many blocks, tiles of adjacent blocks are processed
first to connect each cluster. A node then skips blocks in which only its own component contains its shingles.

Prefixes are slightly longer than the filter requires, so that similar sets share several prefix shingles rather than
just one (Wang, Li and Feng, 2012). This avoids shuffling texts that only share a coincidental phrase or boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from snapsync.llm.batches import iter_bytes
from snapsync.llm.frames import (
    column,
    materialize_lookup,
    assign_weighted_blocks,
    text_column,
    unique_column_name,
)
from snapsync.llm.shingles import (
    PrefixIndex,
    SimilaritySpec,
    cells,
    argsort_by_frequency,
    hash_shingles,
)
from snapsync.llm.tallies import TALLY_SCHEMA, sum_tallies, encode_tally
from snapsync.operators.graph import connected_components
from snapsync.scratch import materialize

COUNT_BITS = 22
BLOCK_SHINGLES = 1 << 19

# Fixed per-node weight added to the shingle count when packing blocks. Bounds the pairs in a tile of very short texts.
_NODE_WEIGHT = 256
_MIN_SLACK = 3
_SHINGLES_PER_SLACK = 50
# Sentinel component id for a shingle that occurs in several components within one block. Never a valid node id.
_MULTIPLE = -1
# A second prefix join shuffles about as much data as replicating every text to this many blocks.
_MIN_BLOCKS_TO_CHAIN = 8


def _prefix_slack(size):
    """Return the number of extra prefix shingles beyond those needed to guarantee an overlap of one."""
    return _MIN_SLACK + size // _SHINGLES_PER_SLACK


def _row_key(id_column: str, text: str) -> Column:
    """Build a composite key that distinguishes rows with duplicate or null ids. Keys sort by id, nulls last."""
    row_id = column(id_column)
    return F.struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        F.xxhash64(text_column(text)).alias("text"),
    )


def _count_shingles(
    rows: DataFrame, similarity: SimilaritySpec, n_buckets: int
) -> Broadcast:
    """Count shingle document frequencies per hash bucket and broadcast their ranks."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.uint32)
        for batch in batches:
            for text in iter_bytes(batch["text"]):
                counts[
                    cells(hash_shingles(text, similarity.shingle_words), n_buckets)
                ] += 1
        if counts.any():
            yield encode_tally("shingles", counts)

    totals = sum_tallies(
        rows.select("text").mapInArrow(count_shingles, TALLY_SCHEMA), n_buckets
    )
    counts = totals.get("shingles", np.zeros(n_buckets, np.int64))
    # Only the order of the counts matters, and their ranks take fewer bytes.
    distinct_counts = np.unique(counts)
    ranks = np.searchsorted(distinct_counts, counts).astype(
        np.min_scalar_type(len(distinct_counts))
    )
    return rows.sparkSession.sparkContext.broadcast(ranks)


def _build_profiles(
    rows: DataFrame, frequencies: Broadcast, similarity: SimilaritySpec
) -> DataFrame:
    """Return each `row` with its shingle set's `size` and `prefix`, minimum prefix overlap (`need`) and `node` id.

    Rows with identical non-empty sets share a node. `copies` counts them, and `stands_for` flags one representative.
    """

    @F.arrow_udf("size bigint, need bigint, digest binary, prefix array<bigint>")
    def compute_profile(texts: pa.Array) -> pa.Array:
        sizes = []
        digests = []
        prefixes = bytearray()
        offsets = [0]
        for text in iter_bytes(texts):
            hashes = hash_shingles(text, similarity.shingle_words)
            size = len(hashes)
            prefix_length = (
                size - similarity.least_partner(size) + 1 + _prefix_slack(size)
            )
            prefixes += hashes[
                argsort_by_frequency(hashes, frequencies.value)[:prefix_length]
            ].tobytes()
            offsets.append(len(prefixes) // 8)
            sizes.append(size)
            digests.append(xxh3_128_digest(hashes.tobytes()))
        min_match_sizes = similarity.least_partner(np.array(sizes, np.int64))
        fields = {
            "size": pa.array(sizes, pa.int64()),
            "need": pa.array(
                np.minimum(min_match_sizes, 1 + _prefix_slack(min_match_sizes))
            ),
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.ListArray.from_arrays(
                offsets, np.frombuffer(prefixes, np.int64)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    profiled = rows.select("row", compute_profile("text").alias("profile"))
    profiles = materialize(
        profiled.select(
            "row", "profile.*", F.monotonically_increasing_id().alias("number")
        )
    )
    groups = (
        profiles.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("number").alias("first"), F.count("*").alias("n"))
    )
    return profiles.join(
        materialize_lookup(groups.filter("n > 1")).rows, "digest", "left"
    ).selectExpr(
        "row",
        "size",
        "need",
        "prefix",
        "coalesce(first, number) AS node",
        "coalesce(n, 1) AS copies",
        "coalesce(first = number, true) AS stands_for",
    )


def _assign_blocks(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Prune nodes that cannot match, and assign the rest a `family` (near-duplicate blocking key) and a `block`."""
    postings = nodes.select("node", F.explode("prefix").alias("shingle"))
    # No broadcast hint, since this grows with the corpus. Materializing it lets the join split skewed keys.
    shared = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    # Near-duplicates differ in their rarest shingles, but usually share their most frequent prefix shingle.
    family = F.expr(
        "max(shiftleft(least(count, 2147483647), 32) | shiftrightunsigned(shiftleft(shingle, 32), 32))"
    )
    overlaps = (
        postings.join(shared, "shingle")
        .groupBy("node")
        .agg(F.count("*").alias("n"), family.alias("family"))
    )
    candidates = (
        nodes.join(overlaps, "node")
        .filter("n >= need")
        .select("node", "size", "family")
    )
    packed = assign_weighted_blocks(
        candidates,
        ["family", "size", "node"],
        F.col("size") + _NODE_WEIGHT,
        block_shingles,
    )
    return materialize(
        nodes.join(
            materialize_lookup(packed.select("node", "family", "block")).rows, "node"
        )
    )


def _build_postings(placed: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Return one row per node and prefix `shingle`, with the largest set size it can match (`reach`)."""
    numerator, denominator = similarity.ratio
    # Bound the size of a match for which this shingle can be among the first shared ones. Apply the length filter and
    # the positional filter, which requires the remaining shingles plus the prefix slack to cover the minimum overlap.
    max_overlap = f"size - place + {_MIN_SLACK} + size DIV {_SHINGLES_PER_SLACK}"
    length_bound = F.expr(f"size * {denominator} DIV {numerator}")
    position_bound = F.expr(
        f"({max_overlap}) * {numerator + denominator} DIV {numerator} - size"
    )
    postings = placed.selectExpr("*", "posexplode(prefix) AS (place, shingle)").drop(
        "prefix"
    )
    return postings.withColumn("reach", F.least(length_bound, position_bound))


def _aggregate_postings(postings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the postings to one summary row per `shingle` and `other_block`."""
    return postings.groupBy("shingle", F.col("block").alias("other_block")).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.count("*").alias("n_nodes"),
        *extra_aggs,
    )


def _visits(placed: DataFrame, met: DataFrame) -> DataFrame:
    """Return each node's candidate blocks (`other_block`), given postings joined to block summaries in `met`."""
    filtered = met.filter(
        "least_size <= reach AND size <= most_reach AND (n_nodes > 1 OR other_block <> block)"
    )
    overlaps = filtered.groupBy("node", "other_block").count().join(placed, "node")
    return overlaps.filter("count >= need").select(
        "row", "node", "size", "copies", "block", "other_block"
    )


def _verify(
    rows: DataFrame,
    visits: DataFrame,
    frequencies: Broadcast,
    similarity: SimilaritySpec,
) -> DataFrame:
    """Verify candidate pairs, returning the linked row count and local component `root` per tile and linked `node`."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("size", "ascending"), ("node", "ascending")])
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        block_ids = (
            None
            if tile["block"][0] == tile["other_block"][0]
            else tile["block"].to_numpy()
        )
        shingle_sets = [
            hash_shingles(text, similarity.shingle_words)
            for text in iter_bytes(tile["text"])
        ]
        roots = nodes.copy()
        n_links = np.zeros(len(nodes), np.int64)
        for probe, matches in PrefixIndex(
            shingle_sets, frequencies.value, similarity
        ).links(block_ids):
            n_links[probe] += copies[matches].sum()
            n_links[matches] += copies[probe]
            merged_roots = np.unique(np.append(roots[matches], roots[probe]))
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
        return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    candidates = (
        rows.join(materialize_lookup(visits).rows, "row")
        .drop("row")
        .dropDuplicates(["node", "other_block"])
    )
    tiles = candidates.withColumns(
        {
            "low": F.least("block", "other_block"),
            "high": F.greatest("block", "other_block"),
        }
    )
    return materialize(
        tiles.groupBy("low", "high").applyInArrow(
            join_tile, "node bigint, root bigint, n_links bigint"
        )
    )


def _merge_components(tile_components: DataFrame) -> DataFrame:
    """Merge per-tile components into one row per `node`, with its global `root` and total `n_links`."""
    # Roots are connected through shared nodes, so only components that span several tiles need iteration.
    merged = connected_components(
        tile_components.selectExpr("root AS member", "node AS group", "n_links")
    )
    return merged.groupBy(F.col("group").alias("node")).agg(
        F.min("component").alias("root"), F.sum("n_links").alias("n_links")
    )


def _find_all_links(
    rows: DataFrame,
    placed: DataFrame,
    frequencies: Broadcast,
    similarity: SimilaritySpec,
) -> DataFrame:
    """Return each linked `node` with its component `root` and exact `n_links`."""
    postings = _build_postings(placed, similarity)
    candidates = _visits(
        placed, postings.join(_aggregate_postings(postings), "shingle")
    )
    return _merge_components(_verify(rows, candidates, frequencies, similarity))


def _mean_blocks_per_family(placed: DataFrame) -> float:
    """Return the mean number of blocks that a family spans, weighted by its node count."""
    families = placed.groupBy("family").agg(
        F.count("*").alias("n"), F.expr("max(block) - min(block) + 1 AS span")
    )
    return families.agg(F.expr("sum(double(n) * span) / sum(n)")).first()[0] or 0.0


def _find_spanning_links(
    rows: DataFrame,
    placed: DataFrame,
    frequencies: Broadcast,
    similarity: SimilaritySpec,
) -> DataFrame:
    """Return the same nodes and roots as `_find_all_links`, skipping tiles that could only add redundant links."""
    if _mean_blocks_per_family(placed) < _MIN_BLOCKS_TO_CHAIN:
        return _find_all_links(rows, placed, frequencies, similarity)
    postings = _build_postings(placed, similarity)
    adjacent = _aggregate_postings(postings).selectExpr(
        "*", "explode(sequence(other_block - 1, other_block + 1)) AS block"
    )
    adjacent_candidates = _visits(placed, postings.join(adjacent, ["shingle", "block"]))
    components = materialize(
        _merge_components(_verify(rows, adjacent_candidates, frequencies, similarity))
    )

    with_roots = placed.join(
        materialize_lookup(components.select("node", "root")).rows, "node", "left"
    )
    postings = _build_postings(
        with_roots.withColumn("root", F.coalesce("root", "node")), similarity
    )
    summaries = _aggregate_postings(
        postings, F.expr(f"if(min(root) = max(root), min(root), {_MULTIPLE}) AS holder")
    )
    # Deduplicate to one row per shingle and component (`holder`), so a node skips its own component in one comparison.
    cross_component = postings.join(
        summaries.select("shingle", "holder").distinct(), "shingle"
    ).filter("holder <> root")
    distant_candidates = _visits(
        placed,
        cross_component.join(summaries, ["shingle", "holder"]).filter(
            "abs(other_block - block) > 1"
        ),
    )
    return _merge_components(
        components.unionByName(
            _verify(rows, distant_candidates, frequencies, similarity)
        )
    )


def _assign_components(
    rows: DataFrame,
    similarity: SimilaritySpec,
    count_bits: int,
    block_shingles: int,
    find_links: Callable[..., DataFrame],
) -> DataFrame:
    """Map each (`row`, `text`) to its `row`, `size`, the `n_links` found, and its component's `first_row` and `n_rows`."""
    frequencies = _count_shingles(rows, similarity, 1 << count_bits)
    profiles = _build_profiles(rows, frequencies, similarity)
    nodes_with_blocks = _assign_blocks(profiles.filter("stands_for"), block_shingles)
    links = find_links(rows, nodes_with_blocks, frequencies, similarity)
    labelled = materialize(
        profiles.join(materialize_lookup(links).rows, "node", "left").selectExpr(
            "row",
            "size",
            "coalesce(root, node) AS component",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    by_component = labelled.filter("n_links > 0").groupBy("component")
    component_stats = materialize_lookup(
        by_component.agg(F.min("row").alias("first"), F.count("*").alias("n"))
    ).rows
    return labelled.join(component_stats, "component", "left").selectExpr(
        "row",
        "size",
        "n_links",
        "coalesce(first, row) AS first_row",
        "coalesce(n, 1) AS n_rows",
    )


def jaccard_components(
    docs: DataFrame,
    similarity: SimilaritySpec = SimilaritySpec(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    count_bits: int = COUNT_BITS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each input row's id, `n_shingles`, `component_id`, `n_links` and `component_size`.

    `component_id` is the smallest id in the connected component, and `n_links` counts the other directly linked rows,
    including exact duplicates. The similarity threshold is inclusive. A text with fewer words than a shingle counts as
    one shingle; a null or blank text has no shingles and no links. Texts are never truncated. Repeated rows count as
    duplicates of each other. Rows with a null id are linked as usual, but `component_id` is null only if every id in
    the component is null. Empty input returns no rows.

    Shingles are compared by 64-bit hashes. `count_bits` and `block_shingles` affect performance but never the result;
    increase `count_bits`, up to 26, for terabyte-scale corpora.
    """
    rows = docs.select(
        _row_key(id_column, text).alias("row"), text_column(text).alias("text")
    )
    return _assign_components(
        rows, similarity, count_bits, block_shingles, _find_all_links
    ).select(
        F.col("row.id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("first_row.id").alias("component_id"),
        "n_links",
        F.col("n_rows").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySpec = SimilaritySpec(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    count_bits: int = COUNT_BITS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id, unchanged, from each of the `jaccard_components`.

    If several rows share that id, one is kept. Rows without words belong to no cluster and are all kept. Components
    are exact, but links are not counted, so large near-duplicate clusters are connected without comparing all pairs.
    """
    join_key = unique_column_name(docs, "row_key")
    row_key = _row_key(id_column, text)
    rows = docs.select(row_key.alias("row"), text_column(text).alias("text"))
    clustered = _assign_components(
        rows, similarity, count_bits, block_shingles, _find_spanning_links
    ).filter("n_rows > 1")
    key_counts = clustered.groupBy(
        "row", F.expr("row = first_row").alias("is_first")
    ).count()
    duplicates = materialize_lookup(
        key_counts.filter("count > 1 OR NOT is_first"),
        n_repeated=F.count_if("is_first"),
    )
    keyed = docs.withColumn(join_key, row_key)
    deduplicated = keyed.join(
        duplicates.rows.select(F.col("row").alias(join_key)), join_key, "left_anti"
    )
    if duplicates.metrics["n_repeated"]:
        repeated_keys = duplicates.rows.filter("is_first").select(
            F.col("row").alias(join_key)
        )
        deduplicated = deduplicated.union(
            keyed.join(repeated_keys, join_key, "left_semi").dropDuplicates([join_key])
        )
    return deduplicated.drop(join_key)
