import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapsync.functions.encoders import hashing_encoder, model_encoder
from snapsync.jobs import search
from snapsync.operators import clustering, neighbours
from snapsync.operators.clustering import CellTree
from snapsync.session import create_local_df
from tests.support import query_rows, collect_sorted


def encode(spark, encoder, texts):
    return [
        vector
        for (vector,) in create_local_df(spark, zip(texts), "t string")
        .select(encoder(F.col("t")))
        .collect()
    ]


def make_vectors_df(spark, matrix):
    return create_local_df(
        spark, enumerate(matrix.tolist()), "id bigint, vector array<double>"
    )


def load_unit_vectors(data_dir):
    rows = query_rows(
        "SELECT id, vector FROM usable_vectors WHERE side = 'stored'", data_dir
    )
    return {
        vec_id: np.array(vector) / np.linalg.norm(vector) for vec_id, vector in rows
    }


def test_hashing_encoder_ignores_case_and_whitespace_and_does_not_truncate(spark):
    long_text = " ".join(f"word{n}" for n in range(30_000))
    texts = [
        "The red Fox",
        " the\n\nRED  fox",
        "fox red the",
        long_text,
        f"{long_text} end",
        "x",
        "?!",
        "",
        None,
    ]
    vectors = encode(spark, hashing_encoder(64), texts)
    assert vectors[0] == vectors[1] != vectors[2]
    assert vectors[3] != vectors[4]
    assert np.linalg.norm(vectors[:6], axis=1) == pytest.approx(1, abs=1e-5)
    assert vectors[6:] == [None] * 3


def test_model_encoder_normalizes_output_and_skips_text_without_words(spark):
    encoder = model_encoder(
        lambda: lambda texts: np.array([[len(text), 4] for text in texts])
    )
    assert encode(spark, encoder, ["abc", None, "..."]) == [
        pytest.approx([0.6, 0.8]),
        None,
        None,
    ]


def test_embed_documents_separates_languages(spark, catalogue):
    vectors = {
        row.doc_id: row for row in search.embed_documents(spark, catalogue).collect()
    }
    documents = query_rows(
        r"SELECT doc_id, regexp_matches(text, '[\pL\p{Nd}]') IS TRUE, lang FROM documents",
        catalogue,
    )
    assert {row[:2] for row in vectors.values()} == {row[:2] for row in documents}
    matrix = np.array(
        [vectors[doc_id].embedding for doc_id, has_text, _ in documents if has_text]
    )
    languages = np.array([lang for _, has_text, lang in documents if has_text])
    cosines = matrix @ matrix.T
    same_language = languages[:, None] == languages
    assert np.diag(cosines) == pytest.approx(1, abs=1e-4)
    assert (
        cosines[same_language & ~np.eye(len(matrix), dtype=bool)].mean()
        > cosines[~same_language].mean() + 0.01
    )


def test_refreshed_embeddings_match_full_recompute(spark, data_dir):
    refreshes_sql = """
        SELECT tconst, last(primarytitle ORDER BY snapshot_date), max(snapshot_date), count(*)
        FROM (SELECT * FROM weekly_titles WINDOW weeks AS (PARTITION BY tconst ORDER BY snapshot_date)
              QUALIFY row_number() OVER weeks = 1 OR primarytitle IS DISTINCT FROM lag(primarytitle) OVER weeks)
        GROUP BY ALL"""
    rows = search.refresh_title_embeddings(
        spark, data_dir, encoder=hashing_encoder(16)
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        query_rows(refreshes_sql, data_dir)
    )
    assert [row.embedding for row in rows] == encode(
        spark, hashing_encoder(16), [row.primarytitle for row in rows]
    )


def test_semantic_search_finds_documents_containing_query_text(spark, catalogue):
    hits = search.semantic_search(spark, catalogue).collect()
    query_ids = [
        item_id for (item_id,) in query_rows("SELECT item_id FROM benchmark", catalogue)
    ]
    assert Counter(hit[:2] for hit in hits) == Counter(product(query_ids, range(1, 11)))
    relevant_pairs_sql = "SELECT item_id, doc_id FROM benchmark b JOIN documents d ON contains(d.text, b.text)"
    relevant_pairs = set(query_rows(relevant_pairs_sql, catalogue))
    matched_query_ids = {
        hit.item_id for hit in hits if (hit.item_id, hit.doc_id) in relevant_pairs
    }
    assert len(matched_query_ids) >= 0.8 * len(
        {item_id for item_id, _ in relevant_pairs}
    )


def test_semantic_search_ranking_matches_brute_force_on_edge_cases(
    spark, awkward, store
):
    hits = collect_sorted(search.semantic_search(spark, awkward, store.root))
    doc_ids, texts = zip(
        *query_rows("SELECT doc_id, text FROM documents ORDER BY doc_id", awkward),
        strict=True,
    )
    vectors = dict(zip(doc_ids, encode(spark, hashing_encoder(), texts), strict=True))
    assert collect_sorted(store.read("document_vectors")) == [
        (doc_id, vector is not None, vector) for doc_id, vector in vectors.items()
    ]

    for item_id, query_text in query_rows(
        "SELECT item_id, text FROM benchmark", awkward
    ):
        [query_vector] = encode(spark, hashing_encoder(), [query_text])
        top_k = sorted(
            (-np.dot(query_vector, vector), doc_id)
            for doc_id, vector in vectors.items()
            if vector
        )[:10]
        expected = [
            (doc_id, pytest.approx(-score, abs=1e-6)) for score, doc_id in top_k
        ]
        assert [hit[2:] for hit in hits if hit[0] == item_id] == expected


def test_long_documents_are_encoded_in_small_batches(spark, tmp_path):
    def model(texts):
        if sum(map(len, texts)) > 3 << 20:
            raise MemoryError("too much text in one batch")
        return np.array([[len(text), 4] for text in texts])

    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    documents = spark.range(0, 60 * cores, 1, cores).selectExpr(
        "id AS doc_id", "repeat('long ', 20000) AS text"
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.sql("SELECT 1L AS item_id, 'long' AS text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    original_value = spark.conf.get(conf_key)
    hits = search.semantic_search(
        spark, str(tmp_path), encoder=model_encoder(lambda: model)
    )
    assert collect_sorted(hits, "place", "doc_id") == list(
        enumerate(range(10), start=1)
    )
    assert spark.conf.get(conf_key) == original_value


def test_tiled_search_matches_broadcast_search(spark, monkeypatch):
    matrix = np.random.default_rng(1).normal(size=(120, 8))
    matrix[::3] = matrix[0]
    queries = make_vectors_df(spark, matrix[:50])
    corpus = make_vectors_df(spark, matrix)
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 16)
    tiled = collect_sorted(
        neighbours.exact_neighbours(queries, corpus, 4, max_broadcast_bytes=0)
    )
    assert tiled == collect_sorted(neighbours.exact_neighbours(queries, corpus, 4))
    assert [hit[2] for hit in tiled[:4]] == [0, 3, 6, 9]


def test_multilevel_tree_has_bounded_fanout_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(clustering, "MAX_CHILDREN", 5)
    monkeypatch.setattr(clustering, "TILE_POINTS", 100)
    vectors = make_vectors_df(spark, np.random.default_rng(2).normal(size=(300, 8)))
    tree = CellTree.learn(vectors.repartition(5), 18)
    single_partition_tree = CellTree.learn(vectors.coalesce(1), 18)
    levels = [collect_sorted(centroids) for centroids, _ in tree.levels]
    members = collect_sorted(tree.members, "id", "cell")
    assert levels == [
        collect_sorted(centroids) for centroids, _ in single_partition_tree.levels
    ]
    assert len(levels) == 2 and all(
        len(centroids) <= 5 for level in levels for _, centroids in level
    )
    assert len(members) == 300 and {cell for _, cell in members} == set(range(16))
    probed = collect_sorted(tree.nearest_cells(vectors, 4), "id", "cell")
    assert len(probed) == 1200 and len(set(members) & set(probed)) >= 295


def test_every_vector_in_large_dataset_contributes_to_centroids(spark):
    """32 of the 70,000 vectors each have a unique nonzero dimension, so skipping one leaves a zero in the centroid."""
    one_hot_expr = (
        "transform(sequence(0, 32), axis -> double(axis = least(id, 32))) AS vector"
    )
    [(centroids, _)] = CellTree.learn(
        spark.range(70_000).selectExpr("id", one_hot_expr), 1
    ).levels
    assert min(centroids.first().centres[0]) > 0


def test_vector_index_build(spark, data_dir):
    vectors = load_unit_vectors(data_dir)
    cells = defaultdict(list)
    rows = search.vector_index_build(spark, data_dir).collect()
    assert sorted(row.vec_id for row in rows) == sorted(vectors)
    for row in rows:
        cells[row.cell_id].append(vectors[row.vec_id])
    assert set(cells) <= set(range(math.ceil(math.sqrt(len(vectors)))))
    for row in rows:
        assert row.cell_size == len(cells[row.cell_id])
        assert row.distance == pytest.approx(
            ((vectors[row.vec_id] - np.mean(cells[row.cell_id], axis=0)) ** 2).sum()
        )
    assignments = {(vectors[row.vec_id].tobytes(), row.cell_id) for row in rows}
    assert len(assignments) == len(dict(assignments))
    assert (
        np.mean([row.distance for row in rows])
        <= 0.92 * np.var(list(vectors.values()), axis=0).sum()
    )


def test_vector_topk_approx(spark, data_dir):
    vectors = load_unit_vectors(data_dir)
    hits = sorted(
        search.vector_topk_approx(spark, data_dir).collect(),
        key=lambda h: (h.vec_id, -h.cosine, h[1]),
    )
    assert [(hit.vec_id, hit.place) for hit in hits] == [
        (vec_id, rank) for vec_id in sorted(vectors) for rank in range(1, 11)
    ]
    assert all(hit.vec_id != hit.neighbour_id for hit in hits)
    assert [hit.cosine for hit in hits] == pytest.approx(
        [vectors[hit[0]] @ vectors[hit[1]] for hit in hits]
    )
    matrix = np.array(list(vectors.values()))
    exact_top_k_sum = np.sort(matrix @ matrix.T - 9 * np.eye(len(matrix)), axis=1)[
        :, -10:
    ].sum()
    assert sum(hit.cosine for hit in hits) >= 0.9 * exact_top_k_sum
