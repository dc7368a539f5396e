"""Append-only dimension and bridge tables. Surrogate ids never change and bridge rows are never deleted."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.operators.merge import filter_new_keys
from snapsync.operators.normalize import (
    assign_ids,
    explode_distinct_tokens,
    lookup_ids,
    find_new_names,
)
from snapsync.scratch import save
from snapsync.session import started_together
from snapsync.sources.store import Store, StoredTable
from snapsync.spec import DimensionSpec, ListSpec

log = logging.getLogger(__name__)


def _with_added_on(df: DataFrame, added_on: date | None) -> DataFrame:
    return df.withColumn("added_on", F.lit(added_on).cast("date"))


class Dimension:
    """A dimension table with a surrogate id, a name and `added_on`."""

    def __init__(self, store: Store, spec: DimensionSpec) -> None:
        self.spec = spec
        self.table = store.table(spec.name)
        self.schema = (
            f"{spec.id_column} bigint, {spec.name_column} string, added_on date"
        )

    def create(self, seed_df: DataFrame | None = None) -> Dimension:
        """Create the table if it does not exist, optionally seeded with the ids and names in `seed_df`."""
        key_cols = [self.spec.id_column]
        if seed_df is not None and not self.table.version:
            initial_df = seed_df.select(
                F.col(self.spec.id_column).cast("bigint"), self.spec.name_column
            )
            self.table.replace(_with_added_on(initial_df, None), key_cols)
        self.table.create(self.schema, key_cols)
        return self

    def extend(self, tokens: DataFrame, added_on: date | None = None) -> int:
        """Append new `token` values with sequential ids and return the number of rows added."""
        self.table.merge_small_parts()
        stored_df = self.table.read()
        head = self.table.head
        new_names = save(find_new_names(tokens, stored_df, self.spec))
        if not new_names.n_rows:
            return 0
        last_id = head.notes.get("last_id") or (
            stored_df.agg(F.max(self.spec.id_column)).first()[0] if head.parts else 0
        )
        with_ids_df = assign_ids(new_names.rows, self.spec, last_id, new_names.n_rows)
        staged_part, _ = self.table.stage(_with_added_on(with_ids_df, added_on))
        self.table.commit_append(staged_part, last_id=last_id + staged_part.n_rows)
        return staged_part.n_rows


class ListTables:
    """The dimension and bridge tables for a list column, plus a quarantine table for tokens over the length limit."""

    def __init__(self, store: Store, spec: ListSpec) -> None:
        self.spec = spec
        self.dimension = Dimension(store, spec.dimension)
        self.bridge = store.table(spec.bridge)
        self.too_long = store.table(f"quarantine/{spec.bridge}")
        self._pair = (*spec.table.key, spec.dimension.id_column)

    def _declarations(self) -> list[tuple[StoredTable, str, Sequence[str]]]:
        parent = self.spec.table
        id_column = self.spec.dimension.id_column
        return [
            (
                self.bridge,
                f"{parent.ddl(parent.key)}, {id_column} bigint, list_position int, added_on date",
                self._pair,
            ),
            (self.dimension.table, self.dimension.schema, [id_column]),
            (
                self.too_long,
                f"{parent.ddl(parent.key)}, token string, added_on date",
                [*parent.key, "token"],
            ),
        ]

    def create(self) -> ListTables:
        for table, schema, key_cols in self._declarations():
            table.create(schema, key_cols)
        return self

    def reset(self) -> ListTables:
        for table, schema, key_cols in self._declarations():
            table.reset(schema, key_cols)
        return self

    def extend(
        self, df: DataFrame, added_on: date | None = None, **metadata: int
    ) -> int:
        """Append new dimension and bridge rows from `df` and return the number of bridge rows added.

        The dimension commits first and the bridge uses only committed ids, so referential integrity always holds
        and a run interrupted between the two commits is safe to retry.
        """
        spec = self.spec
        key_cols = self.spec.table.key
        max_length = self.spec.dimension.width
        is_valid_length = (
            F.lit(True) if max_length is None else F.length("token") <= max_length
        )
        exploded = save(
            explode_distinct_tokens(df, key_cols, spec.column, spec.max_tokens),
            n_too_long=F.count_if(~is_valid_length),
        )
        too_long_dfs = (
            [_with_added_on(exploded.rows.filter(~is_valid_length), added_on)]
            if exploded.metrics["n_too_long"]
            else []
        )
        with started_together(
            self.bridge.spark, self._quarantine, too_long_dfs
        ) as futures:
            self.dimension.extend(exploded.rows.filter(is_valid_length), added_on)
        for future in futures:
            log.info(
                "%s: %d new tokens are longer than %d characters",
                spec.bridge,
                future.result(),
                max_length,
            )

        bridge_df = lookup_ids(
            exploded.rows.filter(is_valid_length),
            self.dimension.table.read(),
            spec.dimension,
        )
        if spec.dimension.folded:
            bridge_df = bridge_df.groupBy(*self._pair).agg(
                F.min("list_position").alias("list_position")
            )
        self.bridge.merge_small_parts()
        stored_df = self.bridge.read_matching(exploded.rows, key_cols)
        return self.bridge.append(
            _with_added_on(filter_new_keys(bridge_df, stored_df, self._pair), added_on),
            **metadata,
        )

    def _quarantine(self, too_long_df: DataFrame) -> int:
        return self.too_long.append(
            filter_new_keys(too_long_df, self.too_long.read(), self.too_long.head.key)
        )

    def catch_up(self, source: StoredTable, added_on: date | None = None) -> int:
        """Incrementally extend the dimension and bridge from rows written to `source` since the last call."""
        synced_version = self.bridge.head.notes.get("source_version", 0)
        source_version = source.version
        return (
            self.extend(
                source.read(since=synced_version),
                added_on,
                source_version=source_version,
            )
            if source_version > synced_version
            else 0
        )

    def read(self) -> DataFrame:
        """Return the bridge rows joined to their dimension names."""
        names_df = self.dimension.table.read().drop("added_on")
        return self.bridge.read().join(names_df, self.spec.dimension.id_column)
