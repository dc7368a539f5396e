"""A five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the last
preserve the input schema. Nulls, duplicate rows, extra columns and empty input are passed through or dropped as
documented on each stage. Texts are always processed in full, without truncation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.llm.bpe import encode_texts, load_vocabulary
from snapsync.llm.credentials import redact_secrets
from snapsync.llm.decontamination import decontaminate
from snapsync.llm.jaccard import drop_near_duplicates
from snapsync.llm.language import fit_language_model, filter_by_language
from snapsync.llm.shingles import SimilaritySpec
from snapsync.scratch import materialize
from snapsync.sources.archive import Archive

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and keep the documents it classifies with high confidence.

    Texts that are null, empty or contain no letters are dropped. Classification uses only the text, so `lang` may be
    null. If no document is labelled, every text that contains a letter is kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Null and blank texts are never clustered.
    """
    return drop_near_duplicates(docs, SimilaritySpec(shingle_words=5, threshold=0.8))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages, and strip those passages from the rest.

    Documents with no benchmark overlap, including null texts, are unchanged.
    """
    return decontaminate(docs, Archive(spark, sf_dir).table("benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated identifiers and endpoints. All rows are kept and nulls are preserved."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. All rows are kept; null or empty text yields no tokens."""
    encoded_df = encode_texts(docs, load_vocabulary())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", filter_languages),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = Archive(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
