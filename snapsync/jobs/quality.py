"""Data quality checks and profiling jobs for the feed and the synced tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.film import CREDITS, CREWS, EPISODES, PEOPLE, RATINGS, TABLES, TITLES
from snapsync.functions.cells import concat_cells, to_integer
from snapsync.functions.lists import tokenize_list
from snapsync.functions.text import fold
from snapsync.operators import profile
from snapsync.operators.constraints import find_cell_violations, find_superseded_rows
from snapsync.operators.dedupe import dedupe_keep_last
from snapsync.operators.joins import adaptive_skew_join
from snapsync.operators.merge import fingerprint_rows
from snapsync.operators.normalize import explode_distinct_tokens
from snapsync.operators.sequences import slice_by_number, with_lag
from snapsync.scratch import materialize
from snapsync.sources.archive import Archive, union_tables
from snapsync.sources.delivery import on_date
from snapsync.sources.store import Store
from snapsync.spec import ROW_HASH, TableSpec

VOTE_PERCENTILES = (25, 50, 75, 90, 99)
HOT_KEY_SHARE = 0.0045

# Each table's foreign key columns, mapped to the table they reference.
FOREIGN_KEYS = {
    PEOPLE: {"knownfortitles": TITLES},
    CREWS: {"tconst": TITLES, "directors": PEOPLE, "writers": PEOPLE},
    EPISODES: {"tconst": TITLES, "parenttconst": TITLES},
    CREDITS: {"tconst": TITLES, "nconst": PEOPLE},
    RATINGS: {"tconst": TITLES},
}
FOREIGN_KEY_LIST_COLUMNS = ("knownfortitles", "directors", "writers")


def _get_row_keys(archive: Archive, *tables: TableSpec) -> DataFrame:
    """Return `table_name`, `snapshot_date`, `line_id` and the concatenated `row_key` for rows that have a key."""

    def select_keys(spec: TableSpec) -> DataFrame:
        return archive.keyed(spec).select(
            "snapshot_date", "line_id", concat_cells(spec.key).alias("row_key")
        )

    return union_tables(tables, select_keys)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing key values, over-length values and duplicate keys in all snapshots of the six tables.

    A database enforcing the declared constraints would reject these rows. A row is reported once per violation;
    among rows that share a key, all but the last are violations.
    """
    archive = Archive(spark, data_dir)
    id_columns = ["line_id", "snapshot_date"]
    cell_violations = union_tables(
        TABLES, lambda spec: find_cell_violations(archive.lines(spec), spec, id_columns)
    )
    superseded = find_superseded_rows(
        _get_row_keys(archive, *TABLES),
        ["row_key", "table_name", "snapshot_date"],
        "line_id",
    )
    first_key_column = F.create_map(
        *(F.lit(name) for spec in TABLES for name in (spec.name, spec.key[0]))
    )
    duplicate_keys = superseded.select(
        "table_name",
        "line_id",
        first_key_column[F.col("table_name")].alias("column_name"),
        F.lit("repeated_key").alias("violation"),
        "snapshot_date",
    )
    return duplicate_keys.unionByName(cell_violations, allowMissingColumns=True)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every snapshot: missing values by type, distinct values, lengths and the mode.

    Profiling the raw rows exposes week-to-week drift, such as a change in the publisher's null markers or values
    that exceed their column width.
    """
    archive = Archive(spark, data_dir)
    return profile.profile_cells(
        union_tables(
            TABLES,
            lambda spec: profile.unpivot_to_cells(archive.lines(spec), spec.columns),
        )
    )


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct counts per column, reading only snapshots not yet sketched.

    A sketch of a few kilobytes is stored per table, snapshot and column, and cumulative counts come from merging
    those sketches alone. The standard error is under 1%.
    """
    archive = Archive(spark, data_dir)
    schema = "table_name string, snapshot_date date, column_name string, n_values bigint, sketch binary"
    sketches = (
        Store(spark, output).table("column_sketches").create(schema, profile.COLUMN_KEY)
    )
    processed_snapshots = (
        sketches.read().select("table_name", "snapshot_date").distinct().collect()
    )

    def get_unprocessed_cells(spec: TableSpec) -> DataFrame:
        is_processed = F.col("snapshot_date").isin(
            [day for table_name, day in processed_snapshots if table_name == spec.name]
        )
        return profile.unpivot_to_cells(
            archive.lines(spec).filter(~is_processed), spec.columns
        )

    sketches.append(profile.sketch_cells(union_tables(TABLES, get_unprocessed_cells)))
    return profile.estimate_distinct(sketches.read())


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate vote count percentiles per snapshot, with a relative rank error of at most 1/10,000.

    Vote counts span six orders of magnitude, so the mean is uninformative. Every percentile is an observed value,
    with no interpolation.
    """
    votes = (
        Archive(spark, data_dir)
        .snapshots(RATINGS)
        .select("snapshot_date", to_integer("numvotes").alias("votes"))
    )
    quantiles = F.percentile_approx(
        "votes", [pct / 100 for pct in VOTE_PERCENTILES], 10_000
    ).cast("array<bigint>")
    summary = votes.groupBy("snapshot_date").agg(
        F.count("votes").alias("n_titles"), quantiles.alias("quantiles")
    )
    by_pct = F.explode(
        F.map_from_arrays(F.lit(list(VOTE_PERCENTILES)), "quantiles")
    ).alias("pct", "votes")
    return summary.select("*", by_pct).select(
        "snapshot_date", "pct", "n_titles", "votes"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the person and series keys that account for about 0.5% or more of the feed's rows, in fixed memory.

    These hot keys cause join skew. The threshold is below 0.5% by more than the sketch's error bound, so no key
    above 0.5% is missed.
    """
    archive = Archive(spark, data_dir)

    def find_hot_keys(spec: TableSpec, column: str) -> DataFrame:
        frequent = profile.find_frequent_values(
            archive.lines(spec), column, HOT_KEY_SHARE
        )
        return frequent.selectExpr(
            f"'{column}' AS column_name", "value AS hot_key", "n_total", "n_estimated"
        )

    return find_hot_keys(CREDITS, "nconst").unionByName(
        find_hot_keys(EPISODES, "parenttconst")
    )


def snapshot_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returned, missing and stale keys per snapshot, flagging a loss of over 10% of the previous keys.

    A truncated download loads without errors, so only a volume check detects it. Stale keys are those still in the
    synced table but absent from the snapshot.
    """
    archive = Archive(spark, data_dir)
    churn = profile.compute_key_churn(
        _get_row_keys(archive, *TABLES), archive.calendar(*TABLES)
    )
    return churn.withColumn("suspect", F.expr("n_missing * 10 > n_previous")).drop(
        "n_previous"
    )


def reconcile_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the synced tables with their latest snapshots by row count and checksum per key bucket.

    Rows are bucketed by the last two characters of their first key column. Only mismatched buckets need a
    row-level comparison.
    """
    archive = Archive(spark, data_dir)

    def get_fingerprints(spec: TableSpec) -> DataFrame:
        bucket = F.right(spec.key[0], F.lit(2)).alias("bucket")
        row_key = concat_cells(spec.key).alias("row_key")
        return fingerprint_rows(archive.keyed(spec), spec).select(
            "snapshot_date", "line_id", row_key, bucket, ROW_HASH
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        return dedupe_keep_last(
            df, ["table_name", "row_key"], ["snapshot_date", "line_id"]
        )

    latest_dates = {
        name: max(dates, default=None)
        for name, dates in archive.dates_by_table(*TABLES).items()
    }
    latest_snapshots = union_tables(
        TABLES,
        lambda spec: get_fingerprints(spec).filter(on_date(latest_dates[spec.name])),
    )
    all_snapshots = union_tables(TABLES, get_fingerprints)
    return profile.compare_checksums(
        deduplicate(all_snapshots),
        deduplicate(latest_snapshots),
        ["table_name", "bucket"],
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in current rows that reference missing titles or people, and count the affected rows.

    The dumps are exported at different times and referential integrity is not enforced. List columns are checked
    too; a row counts once per missing key.
    """
    archive = Archive(spark, data_dir)

    def extract_references(spec: TableSpec) -> DataFrame:
        fk_structs = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(target.name).alias("target"),
                (
                    tokenize_list(name)
                    if name in FOREIGN_KEY_LIST_COLUMNS
                    else F.array(name)
                ).alias("keys"),
            )
            for name, target in FOREIGN_KEYS[spec].items()
        )
        unpivoted = archive.current(spec).select(F.inline(F.array(*fk_structs)))
        return unpivoted.select(
            "column_name", "target", F.explode("keys").alias("missing_key")
        ).dropna()

    references = union_tables(FOREIGN_KEYS, extract_references)
    reference_counts = references.groupBy(*references.columns).agg(
        F.count("*").alias("n_rows")
    )
    existing_keys = _get_row_keys(archive, TITLES, PEOPLE).selectExpr(
        "table_name AS target", "row_key AS missing_key"
    )
    orphans = reference_counts.join(
        existing_keys.distinct(), ["target", "missing_key"], "left_anti"
    )
    return orphans.select("table_name", "column_name", "missing_key", "n_rows")


def director_credit_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directors who are in a title's crew list but not credited as its director, and vice versa.

    Only titles present in both tables are checked. `has_other_credit` distinguishes a person in the wrong category
    from one who is missing altogether.
    """
    archive = Archive(spark, data_dir)
    join_keys = ["tconst", "nconst"]
    crew_directors = explode_distinct_tokens(
        archive.current(CREWS), CREWS.key, "directors"
    ).withColumnRenamed("token", "nconst")
    credit_flags = (
        archive.current(CREDITS)
        .dropna(subset="nconst")
        .groupBy(*join_keys)
        .agg(
            F.expr("bool_or(category <=> 'director') AS directs"),
            F.expr("bool_or(NOT category <=> 'director') AS has_other_credit"),
        )
    )
    mismatches = (
        crew_directors.join(credit_flags, join_keys, "full")
        .fillna(False)
        .filter("directs = (list_position IS NULL)")
    )
    for spec in (CREWS, CREDITS):
        mismatches = adaptive_skew_join(
            mismatches,
            archive.keyed(spec).select("tconst").distinct(),
            "tconst",
            "left_semi",
        )
    return mismatches.selectExpr(
        *join_keys, "if(directs, 'principals', 'crew') AS found_in", "has_other_credit"
    )


def episode_numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in each season's episode numbers.

    Gaps suggest episodes missing from the catalogue, and duplicates suggest episodes entered twice. A season may
    start at any number.
    """
    season_keys = ["parenttconst", "season"]
    number_counts = (
        Archive(spark, data_dir)
        .current(EPISODES)
        .select(
            "parenttconst",
            to_integer("seasonnumber").alias("season"),
            to_integer("episodenumber").alias("number"),
        )
        .dropna()
        .groupBy(*season_keys, "number")
        .agg(F.count("*").alias("n"))
    )
    problems_expr = """
        stack(2, 'gap', previous + 1, number - 1, bigint(number - previous - 1), 'repeat', number, number, n)
        AS (problem, from_number, to_number, n_episodes)"""
    lagged = with_lag(
        slice_by_number(number_counts, "number"),
        season_keys,
        "number",
        "number",
        "previous",
    )
    return lagged.selectExpr(*season_keys, problems_expr).filter(
        "n_episodes > if(problem = 'gap', 0, 1)"
    )


def duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people with the same birth year whose names differ only in case, accents or spacing.

    Each group is probably one person under several keys. Every member is returned with the group's minimum key,
    which is the merge target.
    """
    match_keys = ["folded_name", "birth_year"]
    folded_name = F.trim(F.regexp_replace(fold("primaryname"), " +", " ")).alias(
        "folded_name"
    )
    with_birth_year = (
        Archive(spark, data_dir)
        .current(PEOPLE)
        .withColumn("birth_year", to_integer("birthyear"))
    )
    people = materialize(
        with_birth_year.dropna(subset="birth_year").select(
            "nconst", "primaryname", "birth_year", folded_name
        )
    )
    groups = people.groupBy(*match_keys).agg(
        F.min("nconst").alias("group_nconst"), F.count("*").alias("group_size")
    )
    duplicates = adaptive_skew_join(
        people, groups.filter("group_size > 1 AND folded_name <> ''"), match_keys
    )
    return duplicates.select(
        "nconst", "primaryname", "birth_year", "group_nconst", "group_size"
    )
