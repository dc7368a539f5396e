"""Tests for learned item vectors: agreement with NumPy matrix products and intermediate data size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapsync.functions import kernels
from snapsync.operators import embedding
from snapsync.scratch import save
from tests.support import collect_sorted


def make_features(spark, n_items, stride):
    """Build a DataFrame with three shared features and one unique feature per item."""
    feature_expr = "explode(array(id % 5, 10 + id % 7, -1, 100 + id)) AS feature"
    return spark.range(n_items).selectExpr(
        "id", f"id * {stride} + 1 AS row_no", "'tag' AS kind", feature_expr
    )


@pytest.mark.parametrize("stride", [1, 10_000])
def test_vectors_match_matrix_products_for_dense_and_sparse_row_numbers(spark, stride):
    features = make_features(spark, 300, stride)
    isolated_item = spark.sql(
        f"SELECT 999L AS id, 999L * {stride} AS row_no, 'tag' AS kind, -2L AS feature"
    )
    ids, seeds, tags = np.array(
        collect_sorted(
            features.select("id", F.xxhash64("id"), "feature").filter("feature < 100")
        )
    ).T
    incidence = np.zeros((300, 13))
    expected = np.zeros((300, 64))
    incidence[ids, np.unique(tags, return_inverse=True)[1]] = 1
    expected[ids] = (seeds[:, None] >> np.arange(64) & 1) - 0.5
    for _ in range(2):
        expected = kernels.normalize_rows(
            incidence
            * np.log1p(300 / incidence.sum(axis=0))
            @ kernels.normalize_rows(incidence.T @ expected)
        )
    learned = collect_sorted(
        embedding.learn_item_vectors(features.union(isolated_item)), "row_no", "vector"
    )
    assert np.array([vector for _, vector in learned]) == pytest.approx(
        expected, abs=1e-6
    )


def test_link_count_and_row_size_stay_bounded_for_large_row_numbers(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    saved = []
    monkeypatch.setattr(
        embedding, "save", lambda df: saved.append(save(df)) or saved[-1]
    )
    embedding.learn_item_vectors(
        make_features(spark, 200 * cores, 1300).filter("feature < 100")
    )
    [links] = saved
    assert links.n_rows <= 13 * cores
    assert links.rows.drop("slots").toArrow().nbytes < 100 * links.n_rows


def test_pack_counts_round_trips():
    counts = np.random.default_rng(1).integers(
        0, np.array([[1], [2], [8], [1 << 40]]), (4, 64)
    )
    packed = kernels.pack_counts(counts)
    assert packed.value_lengths().to_pylist() == [0, 1, 3, 40]
    assert (kernels.unpack_counts(packed) == counts).all()
    assert (kernels.unpack_counts(packed[2:]) == counts[2:]).all()
