"""Per-tag counts and sums, maintained incrementally from changed rows instead of being fully recomputed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.operators.merge import prefix_columns
from snapsync.sources.store import Store

_ITEMS_SCHEMA = "item string, tags array<string>, amount bigint, old_tags array<string>, old_amount bigint"
_TOTALS_SCHEMA = "snapshot_date date, tag string, n_items bigint, total_amount bigint"


class TagTotals:
    """The item count and total amount per tag as of each snapshot.

    Changed items are stored with their previous values. Each date's totals are computed from the previous date's by
    subtracting the old values of the changed items and adding their new values.
    """

    def __init__(self, store: Store, name: str) -> None:
        self.items = store.table(f"{name}_items").create(_ITEMS_SCHEMA, ["item"])
        self.totals = store.table(name).create(_TOTALS_SCHEMA, ["snapshot_date", "tag"])

    def apply(self, tags: DataFrame, amounts: DataFrame, snapshot_date: date) -> None:
        """Apply a date's (`item`, `tags`) and (`item`, `amount`) rows. Items missing from an input keep that value."""
        batch = snapshot_date.isoformat()
        if not self.items.has_applied(batch):
            self.items.upsert(self._changed_items(tags, amounts), batch)
        if not self.totals.has_applied(batch):
            self.totals.append(
                self._next_totals(snapshot_date),
                batch,
                items_version=self.items.version,
            )

    def _changed_items(self, tags: DataFrame, amounts: DataFrame) -> DataFrame:
        incoming_df = tags.selectExpr(
            "item", "array_sort(coalesce(tags, array())) AS tags"
        ).join(
            amounts.selectExpr("item", "bigint(coalesce(amount, 0)) AS amount"),
            "item",
            "full",
        )
        stored_df = prefix_columns(
            self.items.read(), ["item"], ["tags", "amount"], "old"
        )
        merged_df = incoming_df.join(stored_df, "item", "left").withColumns(
            {
                "tags": F.coalesce("tags", "old_tags"),
                "amount": F.coalesce("amount", "old_amount", F.lit(0)),
            }
        )
        return merged_df.filter("NOT (tags <=> old_tags AND amount <=> old_amount)")

    def _next_totals(self, snapshot_date: date) -> DataFrame:
        head = self.totals.head
        previous_df = self.totals.read().filter(
            F.col("snapshot_date") == F.lit(head.last_batch).cast("date")
        )
        changes_df = self.items.read(since=head.notes.get("items_version", 0))
        return (
            previous_df.select("tag", "n_items", "total_amount")
            .union(changes_df.selectExpr("explode(tags)", "1", "amount"))
            .union(changes_df.selectExpr("explode(old_tags)", "-1", "-old_amount"))
            .groupBy("tag")
            .agg(
                F.sum("n_items").alias("n_items"),
                F.sum("total_amount").alias("total_amount"),
            )
            .filter("n_items > 0")
            .withColumn("snapshot_date", F.lit(snapshot_date))
        )
