"""Machine learning jobs that predict missing ratings and genres and find related titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.film import CREDITS, CREWS, EPISODES, GENRES, RATINGS, TITLES
from snapsync.functions.cells import to_integer, parse_rating
from snapsync.functions.lists import tokenize_list
from snapsync.functions.text import words
from snapsync.operators.embedding import learn_item_vectors
from snapsync.operators.joins import adaptive_skew_join
from snapsync.operators.neighbours import approximate_neighbours
from snapsync.operators.sequences import add_row_numbers
from snapsync.plans.models import EffectsModel, NoisyOrModel
from snapsync.scratch import materialize
from snapsync.session import union_all
from snapsync.sources.archive import Archive
from snapsync.sources.store import Store

MIN_RATING = 1.0
MAX_RATING = 10.0
N_RELATED_TITLES = 10


def _genre_tokens() -> Column:
    return tokenize_list(GENRES.column, GENRES.max_tokens)


def _explode_features(rows: DataFrame, *keep: str, **feature_cols: Column) -> DataFrame:
    """Explode named feature arrays into (`id`, `kind`, `feature`) rows plus the `keep` columns, dropping nulls."""
    feature_map = F.create_map(
        *(
            item
            for kind, values in feature_cols.items()
            for item in (F.lit(kind), values)
        )
    )
    by_kind = rows.select(
        F.col("tconst").alias("id"),
        *keep,
        F.explode(feature_map).alias("kind", "features"),
    )
    return by_kind.select(
        "id", *keep, "kind", F.explode("features").alias("feature")
    ).dropna()


def predict_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict ratings missing from the first snapshot using type, genre, decade, crew and series features.

    Later ratings are held out and used only to compare the model's RMSE with a baseline that predicts the mean.
    """
    archive = Archive(spark, data_dir)
    store = Store(spark, output)
    titles = archive.current(TITLES)
    decade = F.floor(to_integer("startyear") / 10).cast("string")
    sources = (
        (
            titles,
            {
                "type": F.array("titletype"),
                "genre": _genre_tokens(),
                "decade": F.array(decade),
            },
        ),
        (
            archive.current(CREWS),
            {
                "director": tokenize_list("directors"),
                "writer": tokenize_list("writers"),
            },
        ),
        (archive.current(EPISODES), {"series": F.array("parenttconst")}),
    )
    features = materialize(
        union_all(_explode_features(df, **feature_cols) for df, feature_cols in sources)
    )

    label_cols = (
        F.col("tconst").alias("id"),
        parse_rating("averagerating").cast("double").alias("label"),
    )
    labels = materialize(
        archive.snapshot(RATINGS, archive.first_date(RATINGS))
        .select(*label_cols)
        .dropna()
    )
    feature_kinds = [kind for _, feature_cols in sources for kind in feature_cols]
    EffectsModel(store, "rating_model").fit(
        features, labels, feature_kinds, (MIN_RATING + MAX_RATING) / 2
    )

    unlabeled = titles.selectExpr("tconst AS id").join(labels, "id", "left_anti")
    scored = EffectsModel(store, "rating_model").predict(unlabeled, features)
    predictions = store.table("predicted_ratings").replace(
        scored.join(
            archive.current(RATINGS).select(*label_cols), "id", "left"
        ).selectExpr(
            "id AS tconst",
            f"least(greatest(prediction, {MIN_RATING}), {MAX_RATING}) AS predicted_rating",
            "label AS actual_rating",
            "baseline",
        )
    )
    metrics = predictions.selectExpr(
        "count(actual_rating) AS n_checked",
        "sqrt(avg(pow(predicted_rating - actual_rating, 2))) AS model_rmse",
        "sqrt(avg(pow(baseline - actual_rating, 2))) AS baseline_rmse",
    )
    store.table("rating_model_quality").replace(metrics)
    return predictions.drop("baseline")


def predict_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a genre for titles that had none in the first snapshot using title words, type and credited people.

    Later genres are held out and used only to compare the model's accuracy with a majority-class baseline.
    """
    archive = Archive(spark, data_dir)
    store = Store(spark, output)
    titles = archive.current(TITLES)
    title_features = _explode_features(
        titles, type=F.array("titletype"), word=F.array_distinct(words("primarytitle"))
    )
    person_features = _explode_features(
        archive.current(CREDITS), person=F.array("nconst")
    ).distinct()
    features = materialize(title_features.unionByName(person_features))

    label_cols = (
        F.col("tconst").alias("id"),
        F.array_sort(_genre_tokens()).alias("labels"),
    )
    first_snapshot = archive.snapshot(TITLES, archive.first_date(TITLES))
    labels = materialize(first_snapshot.select(*label_cols).filter("size(labels) > 0"))
    NoisyOrModel(store, "genre_model").fit(features, labels)

    unlabeled = titles.select(*label_cols).join(labels, "id", "left_anti")
    scored = NoisyOrModel(store, "genre_model").predict(unlabeled, features)
    predictions = store.table("predicted_genres").replace(scored)
    metrics = predictions.filter("size(labels) > 0").selectExpr(
        "count(*) AS n_checked",
        "avg(int(array_contains(labels, prediction))) AS model_share_right",
        "avg(int(array_contains(labels, baseline))) AS baseline_share_right",
    )
    store.table("genre_model_quality").replace(metrics)
    return predictions.selectExpr(
        "id AS tconst",
        "prediction AS predicted_genre",
        "nullif(array_join(labels, ','), '') AS actual_genres",
    )


def related_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and store title embeddings from people, genres and words, and return 10 nearest neighbours per title.

    Intended for "more like this" recommendations: duplicate titles rank first, then episodes of the same series and
    titles with overlapping cast and crew. The search is approximate and the score is cosine similarity.
    """
    archive = Archive(spark, data_dir)
    current_titles = archive.current(TITLES).select(
        "tconst", "titletype", "primarytitle", GENRES.column
    )
    titles = materialize(add_row_numbers(current_titles, [], ["tconst"]))
    title_features = _explode_features(
        titles,
        "row_no",
        genre=_genre_tokens(),
        word=words("primarytitle"),
        # The constant "any" feature ensures that every title gets an embedding.
        type=F.array("titletype", F.lit("any")),
    )
    crew = F.explode(
        F.array(tokenize_list("directors"), tokenize_list("writers"))
    ).alias("people")
    people = _explode_features(
        archive.current(CREWS).select("tconst", crew), person=F.col("people")
    ).unionByName(_explode_features(archive.current(CREDITS), person=F.array("nconst")))
    person_features = adaptive_skew_join(
        people, titles.selectExpr("tconst AS id", "row_no"), "id"
    )
    embeddings = learn_item_vectors(
        title_features.unionByName(person_features), titles.select("row_no", "tconst")
    )
    indexed_embeddings = embeddings.selectExpr("tconst", "row_no AS id", "vector")
    vectors = (
        Store(spark, output)
        .table("title_vectors")
        .replace(indexed_embeddings, TITLES.key)
    )
    return (
        approximate_neighbours(vectors, N_RELATED_TITLES)
        .join(vectors.selectExpr("id AS query_id", "tconst"), "query_id")
        .join(vectors.selectExpr("id", "tconst AS related_tconst"), "id")
        .selectExpr("tconst", "place", "related_tconst", "cosine AS score")
    )
