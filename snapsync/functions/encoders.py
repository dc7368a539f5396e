"""Text encoders that map a text column to fixed-dimension unit vectors. Text with no words maps to null."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from snapsync.functions.kernels import add_hashed_features, to_vectors, normalize_rows
from snapsync.functions.text import has_words, words

Encoder = Callable[[Column], Column]
Model = Callable[[list[str]], np.ndarray]

# Intermediate arrays are many times larger than the output vectors, so encode in sub-batches to bound memory use.
_ENCODE_BATCH_SIZE = 256


def hashing_encoder(dimensions: int = 512, word_weight: float = 0.5) -> Encoder:
    """Build an encoder that applies signed feature hashing to a text's distinct word unigrams and bigrams.

    It requires no training or model download. Each vector depends only on its own text, so vectors stored by different
    runs remain comparable. Bigrams have weight 1, as they are more discriminative than unigrams.
    """

    @F.arrow_udf("array<float>")
    def densify(features: pa.Array) -> pa.Array:
        vectors = np.empty((len(features), dimensions), np.float32)
        for start in range(0, len(features), _ENCODE_BATCH_SIZE):
            unigrams, bigrams = features.slice(start, _ENCODE_BATCH_SIZE).flatten()
            matrix = np.zeros((len(unigrams), dimensions))
            add_hashed_features(matrix, unigrams, word_weight)
            add_hashed_features(matrix, bigrams, 1.0)
            vectors[start : start + len(matrix)] = normalize_rows(matrix)
        return to_vectors(vectors, features.is_null())

    def to_signed_buckets(hashes: Column) -> Column:
        return F.transform(
            F.array_distinct(hashes),
            lambda value: F.pmod(value, 2 * dimensions).cast("int"),
        )

    def extract_features(hashes: Column) -> Column:
        n_bigrams = F.size(hashes) - 1
        bigrams = F.zip_with(
            F.slice(hashes, 1, n_bigrams),
            F.slice(hashes, 2, n_bigrams),
            lambda a, b: F.xxhash64(a, b),
        )
        return F.struct(
            to_signed_buckets(hashes).alias("singles"),
            to_signed_buckets(bigrams).alias("pairs"),
        )

    def encode(text: Column) -> Column:
        hashes = F.transform(words(text), lambda word: F.xxhash64(word))
        # Bind the hashes to a lambda variable so the text is tokenized once, not once per reference.
        return densify(
            F.when(has_words(text), F.transform(F.array(hashes), extract_features)[0])
        )

    return encode


def model_encoder(load_model: Callable[[], Model]) -> Encoder:
    """Wrap a user-supplied model as an encoder. It is loaded once per task and receives batches of untruncated text."""

    @F.arrow_udf("array<float>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            valid_mask = np.asarray(texts.is_valid())
            vectors = (
                np.asarray(model(texts.drop_null().to_pylist()))
                if valid_mask.any()
                else np.ones((0, 1))
            )
            matrix = np.zeros((len(texts), vectors.shape[1]))
            matrix[valid_mask] = vectors
            yield to_vectors(normalize_rows(matrix).astype(np.float32), texts.is_null())

    return lambda text: predict(F.when(has_words(text), text))
