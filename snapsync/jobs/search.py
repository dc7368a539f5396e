"""Text embedding and vector search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.film import TITLES
from snapsync.functions.encoders import Encoder, hashing_encoder
from snapsync.functions.text import has_words
from snapsync.functions.vectors import is_valid_vector
from snapsync.operators.neighbours import approximate_neighbours, exact_neighbours
from snapsync.operators.retrieval import assemble_context
from snapsync.plans.revisions import reset_if_revised
from snapsync.plans.vectors import TextEmbeddingTable, VectorIndex
from snapsync.scratch import materialize
from snapsync.session import tuned, ensure_min_parallelism
from snapsync.sources.archive import Archive
from snapsync.sources.store import Store

DIMENSIONS = 64
TOP_K = 10
CONTEXT_DOCUMENTS = 3
CONTEXT_CHARS = 4000

# A Python worker holds several Arrow batches and their working copies in memory. Spark's default is 64 MB per batch.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _read_valid_vectors(archive: Archive, table: str, id_column: str) -> DataFrame:
    vectors = archive.table(table).selectExpr(
        f"{id_column} AS id", "embedding AS vector"
    )
    return vectors.filter(is_valid_vector("vector", DIMENSIONS))


def embed_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Compute and store an embedding of each document's full text.

    Text without a letter or digit has no embedding. The default encoder uses feature hashing and needs no
    download; use `model_encoder` to wrap any other model.
    """
    encode = encoder or hashing_encoder()
    documents = ensure_min_parallelism(
        Archive(spark, data_dir).table("documents").select("doc_id", "text")
    )
    embeddings = documents.select(
        "doc_id",
        has_words("text").alias("has_text"),
        encode(F.col("text")).alias("embedding"),
    )
    with tuned(spark, _BATCH_BYTES_CONFIG_KEY, BATCH_BYTES):
        return (
            Store(spark, output)
            .table("document_vectors")
            .replace(embeddings, ["doc_id"])
        )


def refresh_title_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Incrementally refresh title embeddings, encoding only the new or renamed titles in each weekly snapshot.

    Encoding is the expensive step, and few names change. The result always matches a full re-encoding of the
    latest names.
    """
    archive = Archive(spark, data_dir)
    embeddings = TextEmbeddingTable(
        Store(spark, output),
        TITLES,
        "primarytitle",
        encoder or hashing_encoder(DIMENSIONS, 1.0),
    )
    checksums = archive.checksums(TITLES)
    reset_if_revised([embeddings.table], checksums)
    for day in checksums:
        embeddings.refresh(archive.snapshot(TITLES, day), day)
    return embeddings.table.read()


def semantic_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Embed and store the documents, then find the ten nearest for each question in `benchmark`.

    Queries and documents use the same encoder, and the score is their exact cosine similarity.
    """
    encode = encoder or hashing_encoder()
    documents = embed_documents(spark, data_dir, output, encode).filter("has_text")
    questions = Archive(spark, data_dir).table("benchmark").filter(has_words("text"))
    queries = questions.select(
        F.col("item_id").alias("id"), encode(F.col("text")).alias("vector")
    )
    with tuned(spark, _BATCH_BYTES_CONFIG_KEY, BATCH_BYTES):
        hits = exact_neighbours(
            queries, documents.selectExpr("doc_id AS id", "embedding AS vector"), TOP_K
        )
        return materialize(hits.toDF("item_id", "place", "doc_id", "score"))


def vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top ten stored vectors by cosine similarity for each query vector.

    Query and stored vectors are ignored if they have the wrong dimension, contain missing or infinite values, or
    are all zeros. Ties are broken by lowest id.
    """
    archive = Archive(spark, data_dir)
    queries = _read_valid_vectors(archive, "query_vectors", "query_id")
    hits = exact_neighbours(
        queries, _read_valid_vectors(archive, "embeddings", "vec_id"), TOP_K
    )
    return hits.withColumnRenamed("id", "vec_id")


def vector_topk_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours of each stored vector by probing only nearby cells.

    An exact search would be quadratic in the corpus size. Some true neighbours are missed, but the returned cosine
    similarities are exact.
    """
    hits = approximate_neighbours(
        materialize(
            _read_valid_vectors(Archive(spark, data_dir), "embeddings", "vec_id")
        ),
        TOP_K,
    )
    return hits.selectExpr(
        "query_id AS vec_id", "id AS neighbour_id", "place", "cosine"
    )


def vector_index_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an inverted file (IVF) index, and return each vector's cell and distance to the cell's centroid.

    There are about sqrt(n) cells for n vectors, so a search that probes a few cells scans a small fraction of the
    data. Cell assignments are deterministic.
    """
    vectors = _read_valid_vectors(Archive(spark, data_dir), "embeddings", "vec_id")
    index = VectorIndex(Store(spark, output), "embedding_index").build(
        vectors, DIMENSIONS
    )
    return index.assignments().withColumnRenamed("id", "vec_id")


def retrieve_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a length-limited context for each query vector from its three nearest documents.

    The context is the input for retrieval-augmented generation (RAG). Vectors are matched to documents by id, and
    documents without text are skipped.
    """
    archive = Archive(spark, data_dir)
    texts = (
        archive.table("documents")
        .filter("text <> ''")
        .selectExpr("doc_id AS id", "text")
    )
    candidates = _read_valid_vectors(archive, "embeddings", "vec_id").join(
        texts, "id", "left_semi"
    )
    hits = exact_neighbours(
        _read_valid_vectors(archive, "query_vectors", "query_id"),
        candidates,
        CONTEXT_DOCUMENTS,
    )
    return assemble_context(materialize(hits), texts, CONTEXT_CHARS).withColumnRenamed(
        "ids", "doc_ids"
    )
