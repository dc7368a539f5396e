"""Language identification by multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased, and any character that is neither a letter nor a combining mark is treated as a space. Training
counts the n-grams of all labelled rows into fixed-size arrays within each task, then sums those arrays. The
log-probability matrix is broadcast, and each batch of texts is scored by sparse matrix multiplication.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.llm.batches import iter_strings, start_offsets
from snapsync.llm.frames import text_column, unique_column_name
from snapsync.llm.tallies import TALLY_SCHEMA, sum_tallies, encode_tally

UNDETERMINED = "und"
MIN_SCORE = 0.65

_CHUNK_CHARACTERS = 1 << 17
_MAX_LANGUAGES_IN_TASK = 32
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGrams:
    """Feature extractor that hashes n-grams of 1 to `max_order` characters into 2 ** `bits` buckets."""

    max_order: int = 4
    bits: int = 18

    def sparse_rows(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the hashed n-grams in compressed sparse row (CSR) format: text indices, row offsets and buckets.

        Long texts span multiple rows. Empty rows are omitted.
        """
        context_length = self.max_order - 1
        text_indices, chunk, size = [], [], 0
        for index, text in enumerate(iter_strings(texts)):
            padded = f"{' ' * context_length}{text} "
            for start in range(context_length, len(padded), _CHUNK_CHARACTERS):
                text_indices.append(index)
                chunk.append(padded[start - context_length : start + _CHUNK_CHARACTERS])
                size += len(chunk[-1])
                if size >= _CHUNK_CHARACTERS:
                    yield self._hash(text_indices, chunk)
                    text_indices, chunk, size = [], [], 0
        if chunk:
            yield self._hash(text_indices, chunk)

    def _hash(
        self, text_indices: list[int], chunk: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        code_points = _normalize_code_points(
            np.frombuffer("".join(chunk).encode("utf-32-le"), np.uint32)
        )
        starts = start_offsets(np.fromiter(map(len, chunk), np.int64))
        # An n-gram is counted at its last character: a letter, or the space after one, outside a row's left context.
        is_ngram_end = code_points != _SPACE
        is_ngram_end[1:] |= code_points[:-1] != _SPACE
        is_ngram_end[(starts[:, None] + np.arange(self.max_order - 1)).ravel()] = False
        ends = np.flatnonzero(is_ngram_end)
        buckets = np.empty((len(ends), self.max_order), np.intp)
        hashes = code_points * _HASH_MULTIPLIER
        for order in range(self.max_order):
            buckets[:, order] = hashes.take(ends) >> (32 - self.bits)
            hashes[1:] = (hashes[:-1] + code_points[1:]) * _HASH_MULTIPLIER
        row_offsets = np.searchsorted(ends, starts)
        is_nonempty = np.diff(row_offsets, append=len(ends)) > 0
        return (
            np.array(text_indices)[is_nonempty],
            row_offsets[is_nonempty] * self.max_order,
            buckets.ravel(),
        )


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup = np.full(code_points.max() + 1, _SPACE, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup.take(code_points)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Fitted naive Bayes model with sorted `languages`, each with a log prior and a row of `log_probabilities`."""

    features: NGrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    *,
    features: NGrams = NGrams(),
    smoothing: float = 0.1,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on the full text of every row with a non-null text and label. Duplicate rows are each counted.

    Rows labelled `und` are ignored. Without labelled rows, the model has no languages. To bound the broadcast size,
    fitting fails if the number of languages times the number of buckets exceeds 2 ** 26.
    """
    n_buckets = 1 << features.bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra element after the buckets holds the document count.
        counts_by_language = defaultdict(lambda: np.zeros(n_buckets + 1, np.int64))
        for batch in batches:
            for language in pc.unique(batch["label"]).to_pylist():
                if (
                    language not in counts_by_language
                    and len(counts_by_language) == _MAX_LANGUAGES_IN_TASK
                ):
                    yield encode_tally(*counts_by_language.popitem())
                texts = batch["text"].filter(pc.equal(batch["label"], language))
                counts_by_language[language][-1] += len(texts)
                for _, _, buckets in features.sparse_rows(texts):
                    np.add.at(counts_by_language[language], buckets, 1)
        yield from (encode_tally(*item) for item in counts_by_language.items())

    rows = labelled.select(
        text_column(text).alias("text"), text_column(label).alias("label")
    )
    training_rows = rows.filter(
        F.col("text").isNotNull() & (F.col("label") != UNDETERMINED)
    )
    counts_by_language = sum_tallies(
        training_rows.mapInArrow(count_ngrams, TALLY_SCHEMA), n_buckets + 1
    )
    n_documents = np.array([counts[-1] for counts in counts_by_language.values()])
    log_probs = np.empty((len(counts_by_language), n_buckets), np.float32)
    for row, counts in zip(log_probs, counts_by_language.values(), strict=True):
        row[:] = np.log(
            (counts[:-1] + smoothing) / (counts[:-1].sum() + smoothing * n_buckets)
        )
    return LanguageModel(
        features,
        tuple(counts_by_language),
        np.log(n_documents / max(1, n_documents.sum())),
        log_probs,
    )


def _predict(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
        )
    log_probs = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    features = model.features
    log_priors = model.log_priors
    labels = [*model.languages, UNDETERMINED]

    @F.arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        log_likelihoods = np.zeros((len(log_priors), len(texts)))
        for text_indices, row_offsets, buckets in features.sparse_rows(texts):
            for total, weights in zip(log_likelihoods, log_probs.value, strict=True):
                np.add.at(
                    total,
                    text_indices,
                    np.add.reduceat(
                        weights.take(buckets), row_offsets, dtype=np.float64
                    ),
                )
        # Each character contributes one n-gram per order, so divide by `max_order` to avoid overcounting it.
        log_posterior = log_likelihoods / features.max_order + log_priors[:, None]
        scores = 1 / np.exp(log_posterior - log_posterior.max(axis=0)).sum(axis=0)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        predictions = pa.array(labels).take(
            np.where(has_letter, log_posterior.argmax(axis=0), len(log_priors))
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores * has_letter)], ["language", "score"]
        )

    return predict_language(text_column(text))


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and `score`, its posterior probability.

    Predictions depend only on the text, so duplicate texts get identical results. Ties go to the language that sorts
    first. Texts that are null or contain no letters get `und` with score 0, as do all texts if the model has no
    languages. Empty input returns no rows.
    """
    temp_column = unique_column_name(docs, "prediction")
    predicted = docs.withColumn(temp_column, _predict(docs, model, text))
    return predicted.withColumns(
        {
            "lang_pred": F.col(temp_column)["language"],
            "score": F.col(temp_column)["score"],
        }
    ).drop(temp_column)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Texts that are null or contain no letters are dropped. If the
    model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(text_column(text).rlike(r"\p{L}"))
    prediction = _predict(docs, model, text)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["language"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
