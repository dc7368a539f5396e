"""Analytics tables and reports built from the synced catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.film import CREDITS, CREWS, EPISODES, GENRES, PEOPLE, RATINGS, TITLES
from snapsync.functions.cells import (
    concat_cells,
    exact_mean,
    to_flag,
    to_integer,
    parse_rating,
)
from snapsync.functions.hashing import is_sampled
from snapsync.functions.lists import tokenize_list
from snapsync.operators.dedupe import top_k_per_group
from snapsync.operators.joins import adaptive_skew_join
from snapsync.operators.normalize import explode_distinct_tokens
from snapsync.operators.sequences import slice_by_number, with_lag
from snapsync.scratch import materialize, save
from snapsync.session import run_concurrently
from snapsync.sources.archive import Archive, union_tables
from snapsync.sources.store import Store
from snapsync.spec import TableSpec

TOP_TITLES_LIMIT = 10
TOP_TITLES_MIN_VOTES = 100


def _read_ratings(archive: Archive) -> DataFrame:
    rating = parse_rating("averagerating")
    votes = to_integer("numvotes").cast("bigint")
    return archive.current(RATINGS).select(
        "tconst", rating.alias("rating"), votes.alias("votes")
    )


def _explode_genres(titles: DataFrame) -> DataFrame:
    return titles.withColumn(
        "genre_name", F.explode(tokenize_list(GENRES.column, GENRES.max_tokens))
    )


def _with_series_title(df: DataFrame, archive: Archive) -> DataFrame:
    series = archive.current(TITLES).selectExpr(
        "tconst AS parenttconst", "primarytitle AS series_title"
    )
    return adaptive_skew_join(df, series, "parenttconst", "left")


def typed_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write titles with typed integer and boolean columns, listing failed casts in `bad_columns`.

    The sync stores strings to avoid data loss, but analysts need typed columns. Invalid values become null and no
    rows are dropped.
    """
    conversions = (
        ("isadult", "is_adult", to_flag),
        ("startyear", "start_year", to_integer),
        ("endyear", "end_year", to_integer),
        ("runtimeminutes", "runtime_minutes", to_integer),
    )
    typed_cols = {dst: convert(src) for src, dst, convert in conversions}
    cast_checks = ", ".join(
        f"if({src} IS NOT NULL AND {dst} IS NULL, '{src}', NULL)"
        for src, dst, _ in conversions
    )
    titles = Archive(spark, data_dir).current(TITLES).withColumns(typed_cols)
    result = titles.selectExpr(
        "tconst",
        "titletype",
        "primarytitle",
        *typed_cols,
        f"nullif(concat_ws(',', {cast_checks}), '') AS bad_columns",
        "coalesce(end_year < start_year, false) AS ends_before_start",
    )
    return Store(spark, output).table("typed_titles").replace(result, TITLES.key)


def title_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a denormalized title table with rating, series, top-billed person, credit count and directors.

    This saves consumers five joins. Every title appears exactly once, with nulls where a joined table has no match.
    """
    archive = Archive(spark, data_dir)
    names = archive.current(PEOPLE).select("nconst", "primaryname").dropna()
    credit_stats = (
        archive.current(CREDITS)
        .groupBy("tconst")
        .agg(
            F.count("*").alias("n_credits"),
            F.expr("max(if(ordering = '1', nconst, NULL)) AS nconst"),
        )
    )
    directors = explode_distinct_tokens(
        archive.current(CREWS), CREWS.key, "directors"
    ).withColumnRenamed("token", "nconst")
    # collect_list is safe here: a title's directors come from a single field, so the array size is bounded.
    ordered_names = F.sort_array(
        F.collect_list(F.struct("list_position", "primaryname"))
    )["primaryname"]
    details = (
        archive.current(RATINGS),
        _with_series_title(archive.current(EPISODES), archive).select(
            "tconst", "series_title"
        ),
        adaptive_skew_join(credit_stats, names, "nconst", "left").selectExpr(
            "tconst", "primaryname AS lead_name", "n_credits"
        ),
        adaptive_skew_join(directors, names, "nconst")
        .groupBy("tconst")
        .agg(F.array_join(ordered_names, "; ").alias("director_names")),
    )
    catalog = archive.current(TITLES).select(
        "tconst", "titletype", "primarytitle", "startyear"
    )
    for detail in details:
        catalog = catalog.join(detail.hint("merge"), "tconst", "left")
    return (
        Store(spark, output)
        .table("title_catalog")
        .replace(catalog.fillna({"n_credits": 0}), TITLES.key)
    )


def genre_decade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate title counts, votes and vote-weighted rating by genre and decade, with a subtotal per genre.

    Titles without a valid year are grouped under decade `unknown`, so a genre's decades sum to its `all` row.
    """
    archive = Archive(spark, data_dir)
    year = to_integer("startyear")
    titles = archive.current(TITLES).withColumn(
        "decade", F.nvl((year - year % 10).cast("string"), F.lit("unknown"))
    )
    rollup = (
        _explode_genres(titles.join(_read_ratings(archive).dropna(), "tconst", "left"))
        .groupingSets(
            [["genre_name", "decade"], ["genre_name"]], "genre_name", "decade"
        )
        .agg(
            F.expr("count(*) AS n_titles"),
            F.expr("count(votes) AS n_rated"),
            F.expr("coalesce(sum(votes), 0) AS total_votes"),
            F.expr(
                "try_divide(double(sum(rating * votes)), sum(votes)) AS weighted_rating"
            ),
        )
    )
    return rollup.fillna({"decade": "all"})


def top_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles by rating per genre and title type, among titles with at least 100 votes.

    The vote threshold excludes ratings based on too small a sample. Ties are broken by most votes, then lowest key.
    """
    archive = Archive(spark, data_dir)
    group_cols = ["genre_name", "titletype"]
    ratings = _read_ratings(archive).filter(
        f"rating IS NOT NULL AND votes >= {TOP_TITLES_MIN_VOTES}"
    )
    candidates = _explode_genres(
        archive.current(TITLES).dropna(subset="titletype").join(ratings, "tconst")
    )
    ranked = top_k_per_group(
        candidates,
        group_cols,
        [F.desc("rating"), F.desc("votes"), "tconst"],
        TOP_TITLES_LIMIT,
    )
    return ranked.selectExpr(
        *group_cols,
        "place",
        "tconst",
        "primarytitle",
        "double(rating) AS rating",
        "votes",
    )


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count, lift and Jaccard similarity of genre pairs.

    A lift above 1 means the pair occurs more often than expected by chance among titles with at least one genre.
    """
    genres = F.array_sort(tokenize_list(GENRES.column, GENRES.max_tokens)).alias(
        "genres"
    )
    combination_counts = (
        Archive(spark, data_dir)
        .current(TITLES)
        .groupBy(genres)
        .agg(F.count("*").alias("n"))
    )
    combinations = save(
        combination_counts.filter("size(genres) > 0"),
        n_titles=F.expr("coalesce(sum(n), 0)"),
    )
    # Fan-out is bounded: a combination has at most three genres, and therefore at most three pairs.
    exploded = combinations.rows.selectExpr("explode(genres) AS genre_a", "genres", "n")
    pairs = exploded.selectExpr("genre_a", "explode(genres) AS genre_b", "n").filter(
        "genre_a < genre_b"
    )
    genre_counts = exploded.groupBy("genre_a").agg(F.sum("n").alias("size_a"))
    return (
        pairs.groupBy("genre_a", "genre_b")
        .agg(F.sum("n").alias("n_titles"))
        .join(genre_counts, "genre_a")
        .join(genre_counts.toDF("genre_b", "size_b"), "genre_b")
        .selectExpr(
            "genre_a",
            "genre_b",
            "n_titles",
            f"double(n_titles) * {combinations.metrics['n_titles']} / (double(size_a) * size_b) AS lift",
            "n_titles / (size_a + size_b - n_titles) AS jaccard",
        )
    )


def series_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episode count, mean rating, best episode and previous season's mean for each series and season.

    This shows a series' rating trend. Episodes without a season number are grouped as season -1, which is excluded
    from season-over-season comparisons.
    """
    archive = Archive(spark, data_dir)
    seasons = (
        archive.current(EPISODES)
        .dropna(subset="parenttconst")
        .join(_read_ratings(archive), "tconst", "left")
        .groupBy(
            "parenttconst", F.nvl(to_integer("seasonnumber"), F.lit(-1)).alias("season")
        )
        .agg(
            F.count("*").alias("n_episodes"),
            F.count("rating").alias("n_rated"),
            exact_mean("rating").alias("mean_rating"),
            F.expr(
                "min_by(tconst, if(rating IS NULL, NULL, struct(-rating, tconst))) AS best_tconst"
            ),
        )
    )
    sliced = slice_by_number(
        seasons.withColumn("comparable", F.expr("if(season < 0, NULL, mean_rating)")),
        "season",
    )
    trends = with_lag(sliced, ["parenttconst"], "season", "comparable", "previous_mean")
    metric_cols = (
        "n_episodes",
        "n_rated",
        "mean_rating",
        "best_tconst",
        "previous_mean",
    )
    return _with_series_title(trends, archive).select(
        "parenttconst", "season", "series_title", *metric_cols
    )


def person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's career: credits, titles, main category, active years, mean rating and best-known title.

    Each title counts once per person, even if they have multiple credits on it or it is missing from the title table.
    """
    archive = Archive(spark, data_dir)
    credits_df = materialize(
        archive.current(CREDITS)
        .select("nconst", "tconst", "category")
        .dropna(subset="nconst")
    )
    years = archive.current(TITLES).select(
        "tconst", to_integer("startyear").alias("year")
    )
    titles = years.join(_read_ratings(archive), "tconst", "full")
    title_stats = (
        adaptive_skew_join(
            credits_df.select("nconst", "tconst").distinct(), titles, "tconst", "left"
        )
        .groupBy("nconst")
        .agg(
            F.count("*").alias("n_titles"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            exact_mean("rating").alias("mean_rating"),
            F.expr(
                "min_by(tconst, if(votes IS NULL, NULL, struct(-votes, tconst))) AS best_known_tconst"
            ),
        )
    )
    credit_stats = (
        credits_df.groupBy("nconst", "category")
        .agg(F.count("*").alias("n"))
        .groupBy("nconst")
        .agg(
            F.sum("n").alias("n_credits"),
            F.expr(
                "min_by(category, struct(category IS NULL, -n, category)) AS main_category"
            ),
        )
    )
    careers = title_stats.join(credit_stats, "nconst").join(
        archive.current(PEOPLE), "nconst", "left"
    )
    summary_cols = (
        "main_category",
        "first_year",
        "last_year",
        "mean_rating",
        "best_known_tconst",
    )
    return careers.select(
        "nconst", "primaryname", "n_credits", "n_titles", *summary_cols
    )


def sample_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Write a deterministic development sample of titles with their detail rows, parent series and people.

    Sampling is based on a hash of the key, so it is stable from week to week. Tables are written under `sample/`.
    Returns the key of each included row and the reason it was included.
    """
    archive = Archive(spark, data_dir)
    store = Store(spark, output)
    in_sample = is_sampled("tconst", fraction, seed="development")
    sampled_keys = archive.keyed(TITLES).filter(in_sample).select("tconst").distinct()

    def write_detail_sample(spec: TableSpec) -> DataFrame:
        df = adaptive_skew_join(
            archive.current(spec).filter(in_sample), sampled_keys, "tconst", "left_semi"
        )
        return store.table(f"sample/{spec.name}").replace(
            df.withColumn("reason", F.lit("detail")), spec.key
        )

    detail_specs = (CREWS, EPISODES, CREDITS, RATINGS)
    samples = dict(
        zip(
            detail_specs,
            run_concurrently(spark, write_detail_sample, detail_specs),
            strict=True,
        )
    )

    parents = (
        samples[EPISODES]
        .selectExpr("parenttconst AS tconst", "'parent' AS reason")
        .distinct()
    )
    titles = archive.current(TITLES).join(parents, "tconst", "left")
    credited_people = (
        samples[CREDITS].selectExpr("nconst", "'person' AS reason").distinct()
    )
    for spec, df in (
        (
            TITLES,
            titles.withColumn(
                "reason", F.when(in_sample, "drawn").otherwise(F.col("reason"))
            ),
        ),
        (PEOPLE, archive.current(PEOPLE).join(credited_people, "nconst")),
    ):
        samples[spec] = store.table(f"sample/{spec.name}").replace(
            df.dropna(subset="reason"), spec.key
        )
    return union_tables(
        samples,
        lambda spec: samples[spec].select(
            concat_cells(spec.key).alias("row_key"), "reason"
        ),
    )
