"""Jobs that normalize the feed's list columns into dimension and bridge tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapsync.film import CREDITS, CREWS, GENRES, PEOPLE, PROFESSIONS, TITLES
from snapsync.functions.text import fold
from snapsync.operators import clean, normalize
from snapsync.operators.joins import adaptive_skew_join
from snapsync.plans.dimensions import Dimension, ListTables
from snapsync.scratch import materialize
from snapsync.session import union_all
from snapsync.sources.archive import Archive
from snapsync.sources.delivery import on_date
from snapsync.sources.store import Store
from snapsync.spec import DimensionSpec, ListSpec

CREDIT_JOBS = DimensionSpec("credit_jobs", "job_id", "job")
WRITERS = ListSpec(
    CREWS,
    "writers",
    DimensionSpec("writers", "writer_id", "nconst"),
    bridge="title_writers",
)


def _get_genre_pairs(archive: Archive) -> DataFrame:
    return normalize.explode_distinct_tokens(
        archive.current(TITLES), TITLES.key, GENRES.column, GENRES.max_tokens
    )


def _normalize_weekly(archive: Archive, store: Store, spec: ListSpec) -> DataFrame:
    """Load the dimension and bridge one snapshot at a time, splitting each distinct (key, list) pair only once."""
    tables = ListTables(store, spec).create()
    grouped = archive.snapshots(spec.table).groupBy(*spec.table.key, spec.column)
    first_seen = materialize(grouped.agg(F.min("snapshot_date").alias("snapshot_date")))
    for snapshot_date in archive.dates(spec.table):
        tables.extend(first_seen.filter(on_date(snapshot_date)), snapshot_date)
    return tables.read()


def normalize_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load the genre dimension and title-genre bridge from each snapshot, and return the pairs.

    Only the first three list entries are used, and tokens over the name length limit are quarantined. New genres get
    sequential IDs in name order. The bridge is append-only, and `added_on` records when each pair was inserted.
    """
    pairs = _normalize_weekly(Archive(spark, data_dir), Store(spark, output), GENRES)
    return pairs.selectExpr(
        "tconst", "int(genre_id) AS genre_id", "genre_name", "added_on"
    )


def normalize_list_column(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally normalize writer lists, which can be long and whose dimension grows with the catalog.

    This uses the same workflow as `normalize_genres` with a different spec and no limit on list length.
    """
    pairs = _normalize_weekly(Archive(spark, data_dir), Store(spark, output), WRITERS)
    return pairs.select("tconst", "writer_id", "nconst", "added_on")


def normalize_professions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the profession dimension and bridge tables using case- and accent-insensitive matching.

    The lexicographically smallest spelling is the canonical name. Returns one row per person and profession, with
    the list position of its first occurrence.
    """
    tables = ListTables(Store(spark, output), PROFESSIONS).reset()
    tables.extend(Archive(spark, data_dir).current(PEOPLE))
    return tables.read().selectExpr(
        "nconst",
        "int(profession_id) AS profession_id",
        "profession_name",
        "list_position",
    )


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign dense, stable surrogate keys to the free-text `job` values in credits, one snapshot at a time.

    Fact tables can then store an ID instead of the text. Values are matched exactly, and each snapshot's new values
    are numbered in code point order.
    """
    archive = Archive(spark, data_dir)
    job_tokens = clean.drop_blank_rows(archive.lines(CREDITS), "job").withColumnRenamed(
        "job", "token"
    )
    dimension = Dimension(Store(spark, output), CREDIT_JOBS).create()
    for snapshot_date in archive.dates(CREDITS):
        dimension.extend(job_tokens.filter(on_date(snapshot_date)), snapshot_date)
    return dimension.table.read().select("job", "job_id", "added_on")


def normalize_crew(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode the full director and writer lists into a title-person bridge table.

    This makes crews joinable. Entries with no matching person are kept with `person_exists` set to false.
    """
    archive = Archive(spark, data_dir)
    key_cols = ["tconst", "crew_role"]
    unpivot_expr = (
        "stack(2, 'director', directors, 'writer', writers) AS (crew_role, people)"
    )
    tokens = normalize.explode_distinct_tokens(
        archive.current(CREWS).selectExpr("tconst", unpivot_expr), key_cols, "people"
    )
    people = archive.current(PEOPLE).selectExpr(
        "nconst", "true AS person_exists", "primaryname"
    )
    bridge = adaptive_skew_join(
        tokens.withColumnRenamed("token", "nconst"), people, "nconst", "left"
    ).fillna(False)
    result = bridge.select(
        *key_cols, "nconst", "list_position", "person_exists", "primaryname"
    )
    return (
        Store(spark, output)
        .table("title_crew_members")
        .replace(result, [*key_cols, "nconst"])
    )


def known_for_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link people to their known-for titles, with the number of credits they have on each.

    Links with a missing title or no matching credit are kept so they can be corrected.
    """
    archive = Archive(spark, data_dir)
    key_cols = ["nconst", "tconst"]
    tokens = normalize.explode_distinct_tokens(
        archive.current(PEOPLE), PEOPLE.key, "knownfortitles"
    )
    titles = archive.current(TITLES).selectExpr(
        "tconst", "true AS title_exists", "primarytitle"
    )
    credit_counts = (
        archive.current(CREDITS).groupBy(*key_cols).agg(F.count("*").alias("n_credits"))
    )
    links = (
        adaptive_skew_join(
            tokens.withColumnRenamed("token", "tconst"), titles, "tconst", "left"
        )
        .join(credit_counts, key_cols, "left")
        .fillna({"title_exists": False, "n_credits": 0})
        .select(*key_cols, "list_position", "title_exists", "primarytitle", "n_credits")
    )
    return Store(spark, output).table("person_known_for").replace(links, key_cols)


def character_roles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode each credit's JSON character list into one row per role, preserving malformed JSON as raw text.

    A list that fails to parse produces one row at position 0 with `parsed` set to false, so it can be repaired
    rather than silently dropped.
    """
    credits_df = Archive(spark, data_dir).current(CREDITS)
    roles = normalize.explode_json_list(
        credits_df, [*CREDITS.key, "nconst"], "characters"
    )
    key_cols = [*CREDITS.key, "list_position"]
    result = roles.selectExpr(*key_cols, "nconst", "token AS character_name", "parsed")
    return Store(spark, output).table("character_roles").replace(result, key_cols)


def stale_genre_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the pairs in an append-only genre bridge that are no longer in the feed, and write a pruned bridge.

    `reason` indicates whether the title was removed from the feed or its genre list changed. The pruned bridge
    contains exactly the pairs in the latest snapshot.
    """
    archive = Archive(spark, data_dir)
    latest_date = archive.last_date(TITLES)
    tokens = normalize.explode_list(
        archive.snapshots(TITLES),
        ["tconst", "snapshot_date"],
        GENRES.column,
        GENRES.max_tokens,
    )
    bridge = materialize(
        tokens.groupBy("tconst", F.col("token").alias("genre_name")).agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
    )
    is_current = F.col("last_seen") == F.lit(latest_date)
    Store(spark, output).table("title_genres_pruned").replace(
        bridge.filter(is_current), ["tconst", "genre_name"]
    )
    latest_titles = archive.snapshot(TITLES, latest_date).selectExpr(
        "tconst", "'list_changed' AS reason"
    )
    return (
        bridge.filter(~is_current)
        .join(latest_titles, "tconst", "left")
        .fillna({"reason": "title_absent"})
    )


def collated_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each genre spelling to the known genre dimension, ignoring case and accents, and count its titles.

    This shows which spellings a case-insensitive collation would merge. Unmatched genres have a null ID and are named
    by their lexicographically smallest spelling. `n_group_titles` is the distinct title count across all spellings.
    """
    archive = Archive(spark, data_dir)
    pairs = _get_genre_pairs(archive).withColumn("folded", fold("token"))
    # A title has at most three tokens. Flag one per folded value so summing the flags counts distinct titles.
    is_min_token = F.col("token") == F.min("token").over(
        Window.partitionBy("tconst", "folded")
    )
    spellings = materialize(
        pairs.withColumn("leads", is_min_token)
        .groupBy("token", "folded")
        .agg(F.count("*").alias("n_titles"), F.count_if("leads").alias("n_leading"))
    )
    groups = spellings.groupBy("folded").agg(
        F.min("token").alias("least"), F.sum("n_leading").alias("n_group_titles")
    )
    matched = normalize.lookup_ids(
        spellings.join(groups, "folded"),
        archive.table("known_genres"),
        replace(GENRES.dimension, folded=True),
        "left",
    )
    genre_name = F.coalesce("genre_name", "least").alias("genre_name")
    return matched.select("token", "genre_id", genre_name, "n_titles", "n_group_titles")


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title's genre tokens to IDs from the known genre dimension, dropping unmatched tokens.

    Use this for a curated dimension that the feed must not extend. Names must match exactly.
    """
    archive = Archive(spark, data_dir)
    matched = normalize.lookup_ids(
        _get_genre_pairs(archive), archive.table("known_genres"), GENRES.dimension
    )
    return matched.select("tconst", "genre_id", "list_position")


def list_token_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each genre and profession token, and the rows that lose it when lists are truncated to three entries.

    Use this to decide whether to keep that limit and to find misspelled tokens.
    """
    archive = Archive(spark, data_dir)

    def count_tokens_per_row(spec: ListSpec) -> DataFrame:
        tokens = normalize.explode_list(
            archive.current(spec.table), spec.table.key, spec.column
        )
        grouped = tokens.groupBy(
            F.lit(spec.column).alias("column_name"), *spec.table.key, "token"
        )
        return grouped.agg(
            F.count("*").alias("n"), F.min("list_position").alias("at")
        ).drop(*spec.table.key)

    return (
        union_all(map(count_tokens_per_row, (GENRES, PROFESSIONS)))
        .groupBy("column_name", "token")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("n").alias("n_mentions"),
            F.count_if(F.col("at") > GENRES.max_tokens).alias("n_lost"),
        )
    )


def filter_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop title rows whose genre list is null, empty or the null marker.

    This runs only the first step of list normalization.
    """
    titles = Archive(spark, data_dir).lines(TITLES)
    return clean.drop_blank_rows(titles, GENRES.column).select(
        "line_id", "snapshot_date", "tconst", GENRES.column
    )


def explode_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the first three entries of each title's genre list into trimmed tokens with their positions.

    Empty entries occupy a position but produce no row. Duplicate tokens are kept.
    """
    titles = Archive(spark, data_dir).current(TITLES)
    return normalize.explode_list(titles, TITLES.key, GENRES.column, GENRES.max_tokens)


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct title-genre pairs, deduplicating genres repeated within a list.

    These are the bridge rows before names are mapped to IDs.
    """
    return _get_genre_pairs(Archive(spark, data_dir))


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genre tokens across all rows of all snapshots.

    These are the candidate values for the genre dimension.
    """
    return normalize.distinct_tokens(
        Archive(spark, data_dir).lines(TITLES), GENRES.column, GENRES.max_tokens
    )
