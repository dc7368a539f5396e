"""Test corpus helpers and reference implementations of the operators. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.session import create_local_df

# Column names that collide with the operators' temporary columns or need special quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_key",
        "node",
        "size",
        "count",
        "block",
        "digest",
        "id",
        "key",
        "label",
        "name",
        "payload",
        "place",
    ),
    *(
        "overlap",
        "text_digest",
        "masked",
        "prediction",
        "slice",
        "offset",
        "new_shard",
        "_spread",
        "_slice",
        "a.b",
    ),
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    rows = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(
        spark, rows, "doc_id bigint, text string, n_chars bigint"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "extra"
    }


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.toArrow().to_pylist()}


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, size: int) -> frozenset:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return frozenset(
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    )


def brute_force_components(
    texts: Sequence[str | None], shingle_size: int, threshold: str
) -> list[tuple[int, int, int]]:
    """Return (shingle count, lowest index in component, degree) per text, comparing all pairs that share a shingle."""
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    inverted_index = defaultdict(set)
    for doc_id, doc_shingles in enumerate(shingle_sets):
        for shingle in doc_shingles:
            inverted_index[shingle].add(doc_id)
    adjacency = [
        [
            other_id
            for other_id in set().union(*map(inverted_index.get, doc_shingles))
            - {doc_id}
            if len(doc_shingles & shingle_sets[other_id])
            >= Fraction(threshold) * len(doc_shingles | shingle_sets[other_id])
        ]
        for doc_id, doc_shingles in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root_id in range(len(shingle_sets)):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += adjacency[doc_id]
    return [
        (len(doc_shingles), component_ids[doc_id], len(adjacency[doc_id]))
        for doc_id, doc_shingles in enumerate(shingle_sets)
    ]


def brute_force_hits(
    texts: Iterable[str | None], items: Iterable[tuple], window: int = 13
) -> list[tuple[int, set, set]]:
    """Return (word count, matched word positions, matched item IDs) per text by looking up every n-gram."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, item_tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_tokens) - window + 1, bool(item_tokens))):
            ngram_index[item_tokens[start : start + window]].add(item_id)
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for tokens in map(tokenize, texts):
        matches = [
            (start, size)
            for size in ngram_sizes
            for start in range(len(tokens) - size + 1)
            if tokens[start : start + size] in ngram_index
        ]
        hit_positions = {
            position
            for start, size in matches
            for position in range(start, start + size)
        }
        results.append(
            (
                len(tokens),
                hit_positions,
                set().union(
                    *(
                        ngram_index[tokens[start : start + size]]
                        for start, size in matches
                    )
                ),
            )
        )
    return results
