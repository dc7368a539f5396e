import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapsync.llm import language
from snapsync.llm.language import (
    NGrams,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from snapsync.llm.queries import document_languages
from snapsync.llm.tallies import TALLY_SCHEMA, sum_tallies, encode_tally
from snapsync.session import create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted

LABELLED_TEXTS = [
    ("the weather is nice and the children are playing", "en"),
    ("das wetter ist schön und die kinder spielen", "de"),
    ("погода хорошая и дети играют", "ru"),
    (None, "fr"),
    ("no label", None),
    ("no real label", "und"),
]


def fit(spark, rows):
    return fit_language_model(
        with_conflicting_columns(
            create_local_df(spark, rows, "text string, lang string").coalesce(2)
        )
    )


def entries(texts):
    """Return the sorted n-gram hash buckets for each text."""
    buckets_by_text = [[] for _ in texts]
    for text_indices, row_offsets, buckets in NGrams().sparse_rows(
        pa.array(texts, pa.string())
    ):
        for text_index, row in zip(
            text_indices, np.split(buckets, row_offsets)[1:], strict=True
        ):
            buckets_by_text[text_index] += row.tolist()
    return list(map(sorted, buckets_by_text))


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, LABELLED_TEXTS)


def test_features_are_independent_of_batching_and_chunk_size(monkeypatch):
    texts = ["Hello, wörld 12 times!", None, "", "42", "a", "HELLO; WÖRLD ?? TIMES"]
    batch_features = entries(texts)
    assert batch_features == [entries([text])[0] for text in texts]
    assert batch_features[0] == batch_features[-1] and [
        len(row) for row in batch_features[1:5]
    ] == [0, 0, 0, 8]
    monkeypatch.setattr(language, "_CHUNK_CHARACTERS", 5)
    assert entries(texts) == batch_features


def test_scores_match_naive_bayes_posterior(spark, model):
    assert model.languages == ("de", "en", "ru")
    counts = np.array(
        [
            np.bincount(entries([LABELLED_TEXTS[i][0]])[0], minlength=1 << 18) + 0.1
            for i in (1, 0, 2)
        ]
    )
    likelihoods = np.exp(
        np.log(counts / counts.sum(axis=1, keepdims=True))[
            :, entries(["die in"])[0]
        ].sum(axis=1)
        / 4
    )
    (row,) = identify_languages(documents(spark, ["die in"]), model).collect()
    assert (row.lang_pred, row.score) == (
        "de",
        pytest.approx(likelihoods[0] / likelihoods.sum(), rel=1e-5),
    )


def test_identifies_and_filters_edge_case_rows(spark, model):
    mostly_german = "the children are playing " * 8_000 + "die kinder spielen " * 60_000
    texts = [None, "", "123 !?", "the children", "the children", "дети", mostly_german]
    docs_df = with_conflicting_columns(documents(spark, texts))
    predictions = collect_sorted(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in predictions] == [
        "und",
        "und",
        "und",
        "en",
        "en",
        "ru",
        "de",
    ]
    assert [row[2] for row in predictions[:3]] == [0, 0, 0] and 0.65 < predictions[3][
        2
    ] == predictions[4][2] <= 1
    filtered_df = filter_by_language(docs_df, model, languages=["en", "de"])
    assert (
        collect_sorted(filtered_df, "doc_id") == [(3,), (4,), (6,)]
        and filtered_df.dtypes == docs_df.dtypes
    )
    assert_conflicting_columns_preserved(identify_languages(docs_df, model))


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    tied_model = fit(spark, [("same text", "b"), ("same text", "a")])
    docs_df = documents(spark, ["same"])
    assert collect_sorted(
        identify_languages(docs_df, tied_model), "lang_pred", "score"
    ) == [("a", 0.5)]
    assert filter_by_language(docs_df, tied_model).isEmpty()


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = fit(spark, [])
    docs_df = documents(spark, ["text", "1", None])
    assert (
        collect_sorted(identify_languages(docs_df, empty_model), "lang_pred", "score")
        == [("und", 0)] * 3
    )
    assert collect_sorted(filter_by_language(docs_df, empty_model), "doc_id") == [(0,)]


def test_rejects_count_tables_too_large_to_broadcast(spark):
    arrow_table = pa.Table.from_batches(
        [encode_tally(name, np.arange(5000)) for name in "aab"]
    )
    tallies_df = spark.createDataFrame(arrow_table, TALLY_SCHEMA)
    assert {
        name: counts[-1] for name, counts in sum_tallies(tallies_df, 5000).items()
    } == {"a": 9998, "b": 4999}
    with pytest.raises(ValueError, match="fewer hash bits"):
        sum_tallies(tallies_df, 5000, max_cells=9999)


def test_report_is_accurate_on_held_out_documents_without_label_leakage(
    spark, catalogue, tmp_path
):
    docs = table(catalogue, "documents")
    held_out = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1
    }
    relabelled = [
        {**doc, "lang": "leaked"} if doc["doc_id"] in held_out else doc for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    report = collect_by_id(document_languages(spark, str(tmp_path)))
    assert (
        len(report) == len(docs)
        and {doc_id for doc_id, row in report.items() if row["held_out"]}
        == held_out.keys()
    )
    assert "leaked" not in {row["lang_pred"] for row in report.values()}
    assert sum(
        report[doc_id]["lang_pred"] == lang for doc_id, lang in held_out.items()
    ) >= 0.97 * len(held_out)
