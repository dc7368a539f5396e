"""Tests that evaluate the models on held-out data."""

from pathlib import Path

import duckdb
import numpy as np
import pytest

from snapsync import Store
from snapsync.jobs import models
from snapsync.jobs.sql import load_statement
from tests.support import as_tuples, query_rows, collect_sorted, run_sql


def with_later_cells_replaced(source, target, table, column, value):
    """Mirror an archive at `target`, setting `column` of `table` to `value` in every snapshot but the first."""
    target.mkdir()
    for path in Path(source).glob("*.parquet"):
        if path.stem != table:
            (target / path.name).symlink_to(path)
    replace_expr = f"if(snapshot_date = min(snapshot_date) OVER (), {column}, '{value}') AS {column}"
    duckdb.sql(
        f"SELECT * REPLACE ({replace_expr}) FROM '{source}/{table}.parquet'"
    ).to_parquet(f"{target}/{table}.parquet")
    return str(target)


def test_predict_ratings_beats_mean_baseline_without_label_leakage(
    spark, catalogue, tmp_path
):
    predictions = collect_sorted(
        models.predict_ratings(spark, catalogue, str(tmp_path / "store"))
    )
    squared_errors = [
        (predicted - actual) ** 2
        for _, predicted, actual in predictions
        if actual is not None
    ]
    metrics = Store(spark, str(tmp_path / "store")).read("rating_model_quality").first()
    assert metrics.model_rmse == pytest.approx(
        (sum(squared_errors) / len(squared_errors)) ** 0.5
    )
    assert metrics.model_rmse < 0.9 * metrics.baseline_rmse

    altered_dir = with_later_cells_replaced(
        catalogue, tmp_path / "altered", "title_ratings", "averagerating", "1.0"
    )
    altered_predictions = dict(
        collect_sorted(
            models.predict_ratings(spark, altered_dir), "tconst", "predicted_rating"
        )
    )
    assert altered_predictions == pytest.approx(
        {tconst: predicted for tconst, predicted, _ in predictions}
    )


def test_predict_genres_beats_most_frequent_baseline_without_label_leakage(
    spark, catalogue, tmp_path
):
    predictions = collect_sorted(
        models.predict_genres(spark, catalogue, str(tmp_path / "store"))
    )
    is_correct = [
        predicted in actual.split(",") for _, predicted, actual in predictions if actual
    ]
    metrics = Store(spark, str(tmp_path / "store")).read("genre_model_quality").first()
    assert metrics.model_share_right == pytest.approx(sum(is_correct) / len(is_correct))
    assert metrics.model_share_right > metrics.baseline_share_right + 0.4

    altered_dir = with_later_cells_replaced(
        catalogue, tmp_path / "altered", "title_basics", "genres", "Mime"
    )
    assert collect_sorted(
        models.predict_genres(spark, altered_dir), "tconst", "predicted_genre"
    ) == [p[:2] for p in predictions]


def test_every_unlabelled_title_gets_a_prediction(spark, awkward):
    unrated_sql = r"""
        SELECT tconst, rating FROM titles LEFT JOIN ratings USING (tconst) WHERE tconst NOT IN (
          SELECT tconst FROM weekly_ratings WHERE snapshot_date = (SELECT min(snapshot_date) FROM title_ratings)
             AND regexp_full_match(averagerating, '[0-9]{1,2}\.[0-9]'))"""
    ratings = models.predict_ratings(spark, awkward).filter(
        "predicted_rating BETWEEN 1 AND 10"
    )
    assert collect_sorted(ratings, "tconst", "actual_rating") == sorted(
        query_rows(unrated_sql, awkward)
    )

    first_snapshot_filter = (
        "snapshot_date = (SELECT min(snapshot_date) FROM title_basics)"
    )
    labels = query_rows(
        f"SELECT tconst, token FROM weekly_titles JOIN genre_tokens USING (line_id) WHERE {first_snapshot_filter}",
        awkward,
    )
    genres = dict(
        collect_sorted(
            models.predict_genres(spark, awkward), "tconst", "predicted_genre"
        )
    )
    assert (
        genres.keys()
        == {tconst for (tconst,) in query_rows("SELECT tconst FROM titles", awkward)}
        - dict(labels).keys()
    )
    assert set(genres.values()) <= {token for _, token in labels}


def test_related_titles_recover_duplicates_and_series(spark, catalogue):
    related = collect_sorted(
        models.related_titles(spark, catalogue), "tconst", "place", "related_tconst"
    )
    titles = sorted(
        tconst for (tconst,) in query_rows("SELECT tconst FROM titles", catalogue)
    )
    assert [row[:2] for row in related] == [
        (tconst, rank) for tconst in titles for rank in range(1, 11)
    ]

    duplicates = {
        row[:2]
        for row in as_tuples(run_sql(load_statement("similar_cast_titles"), catalogue))
    }
    assert duplicates and duplicates <= {
        (tconst, related_tconst) for tconst, _, related_tconst in related
    }

    series = dict(
        query_rows(
            "SELECT tconst, parenttconst FROM episodes WHERE parenttconst IS NOT NULL",
            catalogue,
        )
    )
    same_series = [
        series[tconst] == series.get(related_tconst)
        for tconst, _, related_tconst in related
        if tconst in series
    ]
    assert sum(same_series) / len(same_series) > 0.3


def test_related_titles_cover_edge_cases_and_scores_match_stored_vectors(
    spark, awkward, store
):
    related = models.related_titles(spark, awkward, store.root).collect()
    vectors = dict(collect_sorted(store.read("title_vectors"), "tconst", "vector"))
    assert {row.tconst for row in related} == {
        tconst for (tconst,) in query_rows("SELECT tconst FROM titles", awkward)
    }
    for tconst, _, related_tconst, score in related:
        assert tconst != related_tconst
        assert score == pytest.approx(
            np.dot(vectors[tconst], vectors[related_tconst]), abs=1e-6
        )
