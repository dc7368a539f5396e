"""Report queries that run the corpus operators on full tables.

Each takes a SparkSession and a directory containing `documents`, `benchmark`, `pages` and `embeddings` as
`<name>.parquet`. Operator output (texts, spans or files) is reduced to counts and digests so that runs are cheap to
compare. Where a report can be expressed in DuckDB SQL, the reference query follows it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.llm.bpe import decode_id_lists, encode_texts, load_vocabulary
from snapsync.llm.credentials import find_secrets
from snapsync.llm.decontamination import find_contamination
from snapsync.llm.hamming import find_nearest_codes, binary_quantize
from snapsync.llm.jaccard import jaccard_components
from snapsync.llm.language import fit_language_model, identify_languages
from snapsync.llm.sharding import equal_shards, rendezvous_hash, write_shards
from snapsync.llm.shingles import SimilaritySpec
from snapsync.llm.warc import PAGE_ID_FIELD, REFERS_TO_PAGE_FIELD, read_warc, write_warc
from snapsync.scratch import new_scratch_path
from snapsync.sources.archive import Archive

CODE_BITS = 64
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def _joined_digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 13-grams, the matched items and a contamination flag."""
    archive = Archive(spark, data_dir)
    return find_contamination(
        archive.table("documents"), archive.table("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _joined_digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM words WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS first_word,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM words JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.first_word, doc.first_word + doc.size)) AS word
    FROM runs doc JOIN runs item ON doc.run = item.run AND item.is_item AND NOT doc.is_item
), counted AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * counted.n_hit >= len(words), false) AS contaminated
FROM words LEFT JOIN counted USING (id) WHERE NOT is_item
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's finding counts, digest of strong findings, spans and number of linked credentials.

    `spans` covers the full matches. `value_spans` covers only the secret values, which are what redaction masks.
    """

    def format_spans(
        findings: Column, start_field: str = "start", end_field: str = "end"
    ) -> Column:
        return F.transform(
            findings,
            lambda x: F.concat_ws(":", x["kind"], x[start_field], x[end_field]),
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda x: x["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(Archive(spark, data_dir).table("documents")).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        _joined_digest(format_spans(F.filter("secrets", lambda x: x["strong"]))).alias(
            "base_sha256"
        ),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
        F.expr(
            "bigint(coalesce(array_max(secrets.credential) + 1, 0)) AS n_credentials"
        ),
        F.array_join(
            format_spans(F.col("secrets"), "value_start", "value_end"), ","
        ).alias("value_spans"),
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest embeddings, by Hamming distance of their sign bits, for each id divisible by 20."""
    codes = (
        Archive(spark, data_dir)
        .table("embeddings")
        .withColumn("code", binary_quantize("embedding", CODE_BITS))
    )
    return find_nearest_codes(
        codes.filter("vec_id % 20 = 0"), codes, n_bits=CODE_BITS, k=10
    )


HAMMING_NEIGHBOURS_SQL = """
WITH codes AS (
    SELECT vec_id, array_to_string([if(x > 0 AND NOT isnan(x), '1', '0') FOR x IN embedding], '') AS code
    FROM embeddings WHERE len(embedding) = 64
)
SELECT asking.vec_id AS query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY hamming(asking.code, other.code), other.vec_id)::INT AS place,
    other.vec_id AS neighbour_id, hamming(asking.code, other.code)::INT AS distance
FROM codes asking JOIN codes other ON asking.vec_id % 20 = 0
QUALIFY place <= 10
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisits, and report what the fault-tolerant reader returns."""
    pages = Archive(spark, data_dir).table("pages")
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(pages, warc_dir)

    def get_page_id(field: str) -> Column:
        return F.try_element_at("fields", F.lit(field.lower())).cast(
            pages.schema["page_id"].dataType
        )

    is_revisit = F.col("record_type") == "revisit"
    content_length = F.regexp_extract(
        "http_head", r"Content-Length: (\d+)", 1
    ).try_cast("long")
    corruption_error = F.raise_error(
        F.format_string("%s has a gap at byte %d: %s", "file", "offset", "fault")
    )
    return read_warc(spark, warc_dir).select(
        F.when(F.col("fault").isNull(), get_page_id(PAGE_ID_FIELD))
        .otherwise(corruption_error)
        .alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, F.col("payload_digest"))
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        get_page_id(REFERS_TO_PAGE_FIELD).alias("refers_to"),
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), revisits AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM revisits
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, chosen by id checksum, is held out from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = Archive(spark, data_dir).table("documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's connected component and edges (Jaccard similarity >= 0.9 on three-word shingles)."""
    return jaccard_components(
        Archive(spark, data_dir).table("documents"),
        SimilaritySpec(shingle_words=3, threshold=0.9),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    vocabulary = load_vocabulary()
    tokens_bc = spark.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def compute_digests(id_lists: pa.Array) -> pa.Array:
        fields = {
            "n_tokens": id_lists.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            "decoded_sha256": [
                hashlib.sha256(text.encode()).hexdigest()
                for text in decode_id_lists(id_lists, tokens_bc.value)
            ],
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    encoded = encode_texts(Archive(spark, data_dir).table("documents"), vocabulary)
    return encoded.select(
        "doc_id", compute_digests("token_ids").alias("digests")
    ).select("doc_id", "digests.*")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 40 shards, then report the stored rows and each row's shard if a 41st were added."""
    docs = Archive(spark, data_dir).table("documents")
    sharded = write_shards(
        docs, new_scratch_path(spark, "shards"), equal_shards(N_SHARDS)
    )
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_hash("doc_id", equal_shards(N_SHARDS + 1)).alias("grown_shard"),
    )
