"""A tree of k-means cells over the directions of vectors.

Every vector trains every level. A level splits each parent cell into a bounded number of children, so its centres are a
table with one row per parent. While the centres are measured to fit a limit they are broadcast, and vectors find their
cells where they lie; beyond it the two meet in a shuffle. A parent that is too large for one task is cut into tiles,
whose weighted centres are clustered in turn (Guha et al., 2003). Tiles and seeds are chosen by hash, so a rerun on any
cluster finds the same cells.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.functions.kernels import (
    nearest_centroids,
    nearest_leaves,
    quantize,
    to_matrix,
    to_vectors,
    weighted_kmeans,
)
from snapsync.operators.joins import adaptive_skew_join
from snapsync.scratch import MaterializedResult, materialize, save

MAX_BROADCAST_BYTES = 64 << 20
MAX_CHILDREN = 256
TILE_POINTS = 16_384

_POINTS_SCHEMA = "cell bigint, id bigint, vector array<double>, weight double"
_ASSIGNMENT_COLUMNS = ["id", "vector", "distance", "cell"]


def _compute_fan_outs(n_cells: int, max_children: int) -> list[int]:
    """The children per cell at each of the fewest levels that give close to `n_cells` leaves, and never more."""
    depth, fan_outs = 1, []
    while max_children**depth < n_cells:
        depth += 1
    for levels_left in range(depth, 0, -1):
        fan_outs.append(min(round(n_cells ** (1 / levels_left)), max_children))
        n_cells //= fan_outs[-1]
    return fan_outs


def _tile_cells(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The rows with a `tile` of bounded size in their `cell`, and the cells that have several `n_tiles`, if any do."""
    n_tiles = F.ceil(F.count("*") / TILE_POINTS).cast("int").alias("n_tiles")
    large = save(rows.groupBy("cell").agg(n_tiles).filter("n_tiles > 1"))
    if not large.n_rows:
        return rows.withColumn("tile", F.lit(0)), None
    sized = adaptive_skew_join(rows, large.rows, "cell", "left")
    return (
        sized.withColumn("tile", F.expr("pmod(hash(id), coalesce(n_tiles, 1))")).drop(
            "n_tiles"
        ),
        large.rows,
    )


def _split_cells(
    located: DataFrame, n_children: int, iterations: int
) -> MaterializedResult:
    """Per `cell` of the located vectors, the `centres` of up to `n_children` children; in all `n_bytes`."""

    def cluster(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("draw", "ascending"), ("id", "ascending")])
        is_summary = "weight" in tile.column_names
        points = (
            to_matrix(tile["vector"])
            if is_summary
            else quantize(to_matrix(tile["vector"]))
        )
        weights = tile["weight"].to_numpy() if is_summary else np.ones(len(tile))
        seeds, centres, weights = weighted_kmeans(
            points, weights, n_children, iterations
        )
        seeded = tile.select(["cell", "id"]).take(seeds)
        return seeded.append_column("vector", to_vectors(centres)).append_column(
            "weight", pa.array(weights)
        )

    points = located.select("cell", "id", "vector")
    while True:
        tiled, large = _tile_cells(points)
        points = (
            tiled.withColumn("draw", F.xxhash64("vector"))
            .groupBy("cell", "tile")
            .applyInArrow(cluster, _POINTS_SCHEMA)
        )
        if large is None:
            centres = points.groupBy("cell").agg(
                F.sort_array(F.collect_list("vector")).alias("centres")
            )
            return save(
                centres, n_bytes=F.expr("coalesce(sum(8L * size(flatten(centres))), 0)")
            )
        points = materialize(points)


def _find_nearest_children(
    located: DataFrame, level: DataFrame, n_children: int, n: int
) -> DataFrame:
    """For each (`id`, `vector`, `cell`) its `n` nearest children, as the list `near` of (`distance`, `cell`)."""

    def locate(tile: pa.Table, parent: pa.Table) -> pa.Table:
        distances = np.zeros((0, 1))
        children = np.zeros((0, 1), np.int64)
        if len(tile):
            points = quantize(to_matrix(tile["vector"]))
            centres = to_matrix(parent["centres"][0].values)
            nearest = nearest_centroids(points, centres, min(n, len(centres)))
            distances = np.column_stack(
                [((points - centres[child]) ** 2).sum(axis=1) for child in nearest.T]
            )
            children = tile["cell"][0].as_py() * n_children + nearest.astype(np.int64)
        vectors = tile["vector"].cast(pa.list_(tile["vector"].type.value_type))
        return pa.table(
            [tile["id"], vectors, to_vectors(distances), to_vectors(children)],
            _ASSIGNMENT_COLUMNS,
        )

    vector_type = located.schema["vector"].dataType.simpleString()
    tiled, large = _tile_cells(located.select("id", "vector", "cell"))
    sized = (
        level.withColumn("n_tiles", F.lit(1))
        if large is None
        else level.join(large, "cell", "left")
    )
    parents = sized.selectExpr(
        "cell AS cell",
        "centres",
        "explode(sequence(0, coalesce(n_tiles, 1) - 1)) AS tile",
    )
    schema = (
        f"id bigint, vector {vector_type}, distance array<double>, cell array<bigint>"
    )
    found = (
        tiled.groupBy("cell", "tile")
        .cogroup(parents.groupBy("cell", "tile"))
        .applyInArrow(locate, schema)
    )
    return found.select("id", "vector", F.arrays_zip("distance", "cell").alias("near"))


def _assign_root_cell(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("id", "vector", "0L AS cell")


def _explode_nearest_cells(found: DataFrame) -> DataFrame:
    return materialize(found).select(
        "id", "vector", F.explode("near.cell").alias("cell")
    )


def _find_nearest_leaves(vectors: DataFrame, shared: Broadcast, n: int) -> DataFrame:
    """Each (`id`, `vector`) with up to `n` leaves of the broadcast levels as `cells`."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = nearest_leaves(
                quantize(to_matrix(batch["vector"])), shared.value, n
            )
            given = batch["vector"].cast(pa.list_(batch["vector"].type.value_type))
            yield pa.record_batch({"id": batch["id"], "vector": given, "cells": cells})

    schema = f"id bigint, vector {vectors.schema['vector'].dataType.simpleString()}, cells array<bigint>"
    return vectors.select("id", "vector").mapInArrow(locate, schema)


def _explode_cells(listed: DataFrame) -> DataFrame:
    return listed.select("id", "vector", F.explode("cells").alias("cell"))


@dataclass(frozen=True)
class CellTree:
    """The `centres` of each level with its number of children, and the training vectors, each in its leaf `cell`."""

    levels: Sequence[tuple[DataFrame, int]]
    members: DataFrame
    shared: Broadcast | None = None

    @classmethod
    def learn(cls, vectors: DataFrame, n_cells: int, iterations: int = 4) -> "CellTree":
        """A tree over all (`id`, `vector`) rows whose leaves are numbered below `n_cells`. Equal vectors share one.

        The vectors are read several times.
        """
        levels = []
        copies = []
        n_bytes = 0
        located = _assign_root_cell(vectors)
        for n_children in _compute_fan_outs(n_cells, MAX_CHILDREN):
            level = _split_cells(located, n_children, iterations)
            levels.append((level.rows, n_children))
            n_bytes += level.metrics["n_bytes"]
            if n_bytes > MAX_BROADCAST_BYTES:
                shared = None
                located = _explode_nearest_cells(
                    _find_nearest_children(located, *levels[-1], 1)
                )
                continue
            parents = zip(*level.rows.toArrow().columns, strict=True)
            copies.append(
                (
                    {
                        cell.as_py(): to_matrix(centres.values)
                        for cell, centres in parents
                    },
                    n_children,
                )
            )
            shared = vectors.sparkSession.sparkContext.broadcast(list(copies))
            located = _explode_cells(_find_nearest_leaves(vectors, shared, 1))
        return cls(levels, located, shared)

    def nearest_cells(self, vectors: DataFrame, n: int) -> DataFrame:
        """Each (`id`, `vector`) with up to `n` leaves as `cell`, following the `n` nearest cells at every level."""
        return _explode_cells(self.nearest_cell_lists(vectors, n))

    def nearest_cell_lists(self, vectors: DataFrame, n: int) -> DataFrame:
        """Like `nearest_cells`, with one row per vector that lists its `cells`."""
        if self.shared is not None:
            return _find_nearest_leaves(vectors, self.shared, n)
        found = _find_nearest_children(_assign_root_cell(vectors), *self.levels[0], n)
        nearest = F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, n).alias(
            "near"
        )
        for level in self.levels[1:]:
            found = (
                _find_nearest_children(_explode_nearest_cells(found), *level, n)
                .groupBy("id")
                .agg(F.first("vector").alias("vector"), nearest)
            )
        return materialize(found.selectExpr("id", "vector", "near.cell AS cells"))
