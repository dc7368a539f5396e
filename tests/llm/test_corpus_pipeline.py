"""End-to-end tests for the corpus pipeline. All documents, and the secret token in one of them, are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from snapsync.llm.bpe import decode_tokens, load_vocabulary
from snapsync.scratch import materialize
from snapsync.session import create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    brute_force_components,
    brute_force_hits,
    table,
    with_conflicting_columns,
)
from tests.llm.test_credentials import find_high_confidence_spans
from tests.support import collect_sorted

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def random_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["th", "er", "on", "an", "re", "ing"], k=3))
        for _ in range(n_words)
    )


def test_each_stage_is_applied_and_handles_edge_case_rows(spark, tmp_path):
    benchmark_text = random_text("item", 15)
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    texts = [
        random_text(0, 300),
        None,
        "",
        "12 34",
        random_text(0, 300),
        random_text(0, 299),
        f"{random_text(6, 20)} {benchmark_text}",
    ]
    texts += [
        f"{random_text(7, 180_000)}, {benchmark_text}.",
        f"{random_text(8, 40)} token=madeUp123 and on",
    ]
    rows = [
        (doc_id, text, "en" if doc_id % 4 else None, None, None)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        create_local_df(
            spark, [*rows, rows[0], (None, random_text(9, 50), None, "s", 1)], SCHEMA
        )
    )
    current_df, ids_by_stage = docs_df.coalesce(2), {}
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == docs_df.dtypes
        current_df = materialize(stage(spark, current_df, str(tmp_path)))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted(current_df, "doc_id")
        ]
    assert ids_by_stage == {
        "language_id": [None, 0, 0, 4, 5, 6, 7, 8],
        "jaccard_join": [None, 0, 6, 7, 8],
        **dict.fromkeys(
            ("decontamination", "secret_scan", "bpe_encoding"), [None, 0, 7, 8]
        ),
    }
    output_texts = [
        text
        for _, text in collect_sorted(
            decode_tokens(current_df, load_vocabulary()), "doc_id", "text"
        )
    ]
    assert output_texts == [
        random_text(9, 50),
        texts[0],
        texts[7].replace(benchmark_text, ""),
        texts[8].replace("madeUp123", "[REDACTED]"),
    ]
    assert_conflicting_columns_preserved(current_df)


def test_handles_empty_inputs(spark, tmp_path):
    create_local_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_local_df(spark, [], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cleans_sample_corpus_and_preserves_clean_documents(spark, catalogue):
    docs = table(catalogue, "documents")
    items = [(item["item_id"], item["text"]) for item in table(catalogue, "benchmark")]
    output_by_id = dict(
        collect_sorted(
            decode_tokens(corpus_pipeline.run(spark, catalogue), load_vocabulary()),
            "doc_id",
            "text",
        )
    )

    def compute_clean_mask(texts):
        reference_results = zip(
            texts,
            brute_force_components(texts, 5, "0.8"),
            brute_force_hits(texts, items),
            strict=True,
        )
        return [
            not (find_high_confidence_spans(text) or n_links or hit_positions)
            for text, (*_, n_links), (_, hit_positions, _) in reference_results
        ]

    assert all(compute_clean_mask(list(output_by_id.values())))
    clean_docs = [
        doc
        for doc, is_clean in zip(
            docs, compute_clean_mask([doc["text"] for doc in docs]), strict=True
        )
        if is_clean
    ]
    assert all(
        output_by_id.get(doc["doc_id"]) == doc["text"]
        for doc in clean_docs
        if len(doc["text"] or "") > 100
    )
