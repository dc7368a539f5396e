"""Change data capture (CDC) and history jobs over consecutive snapshots."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.film import CREDITS, CREWS, GENRES, RATINGS, TABLES, TITLES
from snapsync.functions.cells import to_integer, parse_rating
from snapsync.functions.lists import tokenize_list
from snapsync.operators.dedupe import top_k_per_group
from snapsync.operators.merge import build_change_records, join_versions
from snapsync.operators.temporal import as_of_join
from snapsync.plans.history import HistoryTable, ReplicaTable
from snapsync.plans.revisions import reset_if_revised
from snapsync.plans.totals import TagTotals
from snapsync.scratch import materialize
from snapsync.sources.archive import Archive, union_tables
from snapsync.sources.store import Layout, Store
from snapsync.spec import TableSpec

MOVERS_PER_WEEK = 100

_CHURN_CONDITIONS = {
    "n_filled": "old_{0} IS NULL AND new_{0} IS NOT NULL",
    "n_cleared": "old_{0} IS NOT NULL AND new_{0} IS NULL",
    "n_altered": "old_{0} <> new_{0}",
}


def change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Diff consecutive credit snapshots and write the inserts, updates and deletes to a date-partitioned audit table.

    Snapshots only capture state, while downstream systems need change events. Each record has the before and after
    values. A key that reappears after being deleted produces a new insert.
    """
    key_cols = ["snapshot_date", *CREDITS.key]
    changes = build_change_records(
        *Archive(spark, data_dir).consecutive(CREDITS), key_cols, CREDITS.payload
    )
    return (
        Store(spark, output)
        .table("credit_changes")
        .replace(changes, key_cols, Layout(partition_by=["snapshot_date"]))
    )


def apply_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a crew replica from change records only, soft-deleting removed rows and restoring any that reappear.

    Active rows always match the latest snapshot, and soft-deleted rows retain their last values. A large number of
    restored rows suggests a truncated dump.
    """
    archive = Archive(spark, data_dir)
    replica = ReplicaTable(Store(spark, output), CREWS)
    checksums = archive.checksums(CREWS)
    reset_if_revised([replica.table], checksums)
    for previous_date, snapshot_date in pairwise([None, *checksums]):
        old = archive.snapshot(CREWS, previous_date)
        new = archive.snapshot(CREWS, snapshot_date)
        replica.apply(
            materialize(build_change_records(old, new, CREWS.key, CREWS.payload)),
            snapshot_date,
        )
    return replica.table.read()


def scd2_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of titles one snapshot at a time, adding a version whenever values change.

    This supports point-in-time queries. A version is valid until the next one starts and is not closed when the
    title is missing from a snapshot.
    """
    archive = Archive(spark, data_dir)
    history = HistoryTable(Store(spark, output), TITLES)
    checksums = archive.checksums(TITLES)
    reset_if_revised([history.table], checksums)
    for snapshot_date in checksums:
        history.apply(archive.snapshot(TITLES, snapshot_date), snapshot_date)
    return history.read()


def rating_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged title lookup to the rating as of the request time, and flag whether it has since changed.

    This reconstructs what the user saw. A snapshot is effective from the start of its date, regardless of arrival
    time. Requests with no effective rating are kept with nulls.
    """
    archive = Archive(spark, data_dir)
    requests = (
        archive.table("lookup_requests").filter("by_column = 'tconst'").distinct()
    )
    lookups = requests.withColumnRenamed("term", "tconst")
    joined = as_of_join(
        lookups, archive.snapshots(RATINGS), RATINGS.key, RATINGS.payload, at="asked_at"
    )
    is_unchanged = " AND ".join(
        f"in_force.{column} <=> latest.{column}" for column in RATINGS.payload
    )
    changed_since = f"if(in_force IS NULL, NULL, NOT ({is_unchanged})) AS changed_since"
    return joined.selectExpr(
        "request_id", "tconst AS term", "in_force.*", changed_since
    )


def column_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that were populated, set to null or modified, per week and column.

    Use this to diagnose an unusually large sync. Only keys present in both weeks are compared, and unchanged columns
    are reported with zero counts.
    """
    archive = Archive(spark, data_dir)
    comparison_dates = archive.calendar(*TABLES).dropna()

    def compute_churn(spec: TableSpec) -> DataFrame:
        joined = join_versions(
            *archive.consecutive(spec), ["snapshot_date", *spec.key], spec.payload
        )
        date_spine = comparison_dates.filter(f"table_name = '{spec.name}'").select(
            "snapshot_date"
        )

        def build_counts_expr(column: str) -> str:
            counts = ", ".join(
                f"count_if({cond.format(column)}) AS {alias}"
                for alias, cond in _CHURN_CONDITIONS.items()
            )
            return f"struct('{column}' AS column_name, count(new_exists) AS n_compared, {counts})"

        return (
            joined.unionByName(date_spine, allowMissingColumns=True)
            .groupBy("snapshot_date")
            .agg(
                F.expr(
                    f"array({', '.join(map(build_counts_expr, spec.payload))}) AS by_column"
                )
            )
            .select("snapshot_date", F.inline("by_column"))
        )

    return union_tables(TABLES, compute_churn)


def vote_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 titles by vote gain for each week.

    A title must have a valid vote count in both weeks. Ties are broken by key, so ranks are unique.
    """
    joined = join_versions(
        *Archive(spark, data_dir).consecutive(RATINGS),
        ["snapshot_date", "tconst"],
        RATINGS.payload,
    )
    votes = to_integer("new_numvotes").cast("bigint")
    gains = joined.withColumns(
        {"votes": votes, "gain": votes - to_integer("old_numvotes")}
    ).filter("gain > 0")
    ranked = top_k_per_group(
        gains, ["snapshot_date"], [F.desc("gain"), "tconst"], MOVERS_PER_WEEK
    )
    ratings = (
        parse_rating(f"{side}_averagerating").cast("double").alias(f"{side}_rating")
        for side in ("old", "new")
    )
    return ranked.select("snapshot_date", "place", "tconst", "votes", "gain", *ratings)


def genre_totals_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain weekly title and vote totals per genre, processing only changed titles.

    When a title's genres change, its votes move to the new genres. Titles dropped from the feed are still counted.
    Each week's totals match a full recomputation.
    """
    archive = Archive(spark, data_dir)
    totals = TagTotals(Store(spark, output), "genre_totals")
    item = F.col("tconst").alias("item")
    genres = tokenize_list(GENRES.column, GENRES.max_tokens)
    votes = to_integer("numvotes")
    checksums = archive.checksums(TITLES, RATINGS)
    reset_if_revised([totals.totals, totals.items], checksums)
    for snapshot_date in checksums:
        tags = archive.snapshot(TITLES, snapshot_date).select(
            item, genres.alias("tags")
        )
        totals.apply(
            tags,
            archive.snapshot(RATINGS, snapshot_date).select(
                item, votes.alias("amount")
            ),
            snapshot_date,
        )
    return totals.totals.read().toDF(
        "snapshot_date", "genre_name", "n_titles", "total_votes"
    )
