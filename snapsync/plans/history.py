"""SCD Type 2 history tables and CDC replicas with soft deletes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.operators.merge import filter_changed_rows, fingerprint_rows
from snapsync.sources.store import Store
from snapsync.spec import ROW_HASH, TableSpec


class HistoryTable:
    """An SCD Type 2 table. Each row version is valid from `valid_from` (inclusive) to `valid_to` (exclusive)."""

    def __init__(self, store: Store, spec: TableSpec) -> None:
        self.spec = spec
        schema = f"{spec.ddl()}, {ROW_HASH} bigint, version_no int, valid_from date, valid_to date"
        self.table = store.table(f"{spec.name}_history").create(
            schema, [*spec.key, "version_no"]
        )

    def apply(self, snapshot: DataFrame, snapshot_date: date) -> None:
        """Insert a version for each new or changed row and close the previous version in the same commit.

        The snapshot must have one row per key. Keys missing from the snapshot keep their current version.
        """
        if self.table.has_applied(snapshot_date.isoformat()):
            return
        spec = self.spec
        date_literal = f"DATE '{snapshot_date}'"
        current_df = self.table.read().filter("valid_to IS NULL")
        changes_df = filter_changed_rows(
            fingerprint_rows(snapshot.select(*spec.columns), spec), current_df, spec.key
        )

        def build_version_expr(
            prefix: str, version_no: str, valid_from: str, valid_to: str
        ) -> str:
            fields = ", ".join(
                f"`{prefix}{name}` AS `{name}`" for name in (*spec.payload, ROW_HASH)
            )
            return f"struct({fields}, {version_no} AS version_no, {valid_from} AS valid_from, {valid_to} AS valid_to)"

        new_version = build_version_expr(
            "", "coalesce(stored_version_no, 0) + 1", date_literal, "date(NULL)"
        )
        closed_version = build_version_expr(
            "stored_", "stored_version_no", "stored_valid_from", date_literal
        )
        versions_df = changes_df.select(
            *spec.key, F.expr(f"inline(array({new_version}, {closed_version}))")
        )
        self.table.upsert(
            versions_df.dropna(subset="version_no"), snapshot_date.isoformat()
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .drop(ROW_HASH)
            .withColumn("is_current", F.isnull("valid_to"))
        )


class ReplicaTable:
    """A downstream replica maintained from CDC records. Rows are soft-deleted, and a later insert restores them."""

    def __init__(self, store: Store, spec: TableSpec) -> None:
        self.spec = spec
        schema = f"{spec.ddl()}, is_deleted boolean, deleted_on date, n_revivals int"
        self.table = store.table(f"{spec.name}_mirror").create(schema, spec.key)

    def apply(self, changes_df: DataFrame, snapshot_date: date) -> None:
        """Merge one date's change records."""
        if self.table.has_applied(snapshot_date.isoformat()):
            return
        delete_state_df = self.table.lookup(
            ["is_deleted", "n_revivals"], keys=changes_df
        )
        upserts_df = changes_df.join(
            delete_state_df, list(self.spec.key), "left"
        ).selectExpr(
            *(f"`{name}`" for name in self.spec.key),
            *(
                f"if(operation = 'delete', old_{name}, new_{name}) AS `{name}`"
                for name in self.spec.payload
            ),
            "operation = 'delete' AS is_deleted",
            f"if(operation = 'delete', DATE '{snapshot_date}', NULL) AS deleted_on",
            "coalesce(n_revivals + int(is_deleted AND operation = 'insert'), 0) AS n_revivals",
        )
        self.table.upsert(upserts_df, snapshot_date.isoformat())
