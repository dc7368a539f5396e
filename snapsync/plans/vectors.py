"""Persisted search vectors: a clustered vector index and an incrementally refreshed text embedding table."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.functions.encoders import Encoder
from snapsync.functions.vectors import squared_distance, l2_normalize
from snapsync.operators.clustering import CellTree
from snapsync.operators.merge import filter_changed_rows
from snapsync.scratch import save
from snapsync.sources.store import Layout, Store
from snapsync.spec import TableSpec


class VectorIndex:
    """An index of L2-normalized vectors clustered into cells, with the size and centroid of each cell."""

    def __init__(self, store: Store, name: str) -> None:
        self.members = store.table(f"{name}_vectors")
        self.cells = store.table(f"{name}_cells")

    def build(self, vectors_df: DataFrame, dimensions: int) -> VectorIndex:
        """Rebuild the index from (`id`, `vector`) rows. All vectors must be valid."""
        normalized = save(
            vectors_df.select("id", l2_normalize("vector").alias("vector"))
        )
        tree = CellTree.learn(
            normalized.rows, max(1, math.ceil(math.sqrt(normalized.n_rows)))
        )
        assigned_df = tree.members.selectExpr("id", "vector", "int(cell) AS cell_id")
        members = self.members.replace(assigned_df, ["id"], Layout(sort_by=["cell_id"]))
        means = ", ".join(f"avg(vector[{dim}])" for dim in range(dimensions))
        cells = members.groupBy("cell_id").agg(
            F.count("*").alias("cell_size"), F.expr(f"array({means}) AS centre")
        )
        self.cells.replace(cells, ["cell_id"])
        return self

    def assignments(self) -> DataFrame:
        """Return each `id` with its `cell_id`, `cell_size` and squared `distance` to the cell centroid."""
        joined_df = self.members.read().join(self.cells.read(), "cell_id")
        return joined_df.select(
            "id",
            "cell_id",
            "cell_size",
            squared_distance("vector", "centre").alias("distance"),
        )


class TextEmbeddingTable:
    """Stores the `embedding` of one text column of a source table, with `refreshed_on` and `n_refreshes`."""

    def __init__(
        self, store: Store, spec: TableSpec, column: str, encoder: Encoder
    ) -> None:
        self.key = spec.key
        self.column = column
        self.encoder = encoder
        schema = f"{spec.ddl((*spec.key, column))}, refreshed_on date, n_refreshes int, embedding array<float>"
        self.table = store.table(f"{spec.name}_vectors").create(schema, spec.key)

    def refresh(self, snapshot_df: DataFrame, snapshot_date: date) -> int:
        """Upsert embeddings for new and changed texts and return their count. Expects one row per key."""
        if self.table.has_applied(snapshot_date.isoformat()):
            return 0
        stored = self.table.lookup([self.column, "n_refreshes"])
        changed = filter_changed_rows(
            snapshot_df.select(*self.key, self.column),
            stored,
            self.key,
            guard=[self.column],
        )
        updates_df = changed.withColumns(
            {
                "refreshed_on": F.lit(snapshot_date),
                "n_refreshes": F.expr("coalesce(stored_n_refreshes, 0) + 1"),
                "embedding": self.encoder(F.col(self.column)),
            }
        )
        return self.table.upsert(updates_df, snapshot_date.isoformat())
