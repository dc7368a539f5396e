"""Build the context for retrieval-augmented generation (RAG) from ranked search hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEPARATOR = "\n\n"


def assemble_context(
    hits: DataFrame, documents: DataFrame, max_chars: int
) -> DataFrame:
    """Return the ranked hit `ids`, their concatenated texts as `context`, and a `truncated` flag per `query_id`.

    `hits` has the top few results of each query (`query_id`, `place`, `id`), and `documents` has `id` and `text`.
    """
    ranked_hits = F.sort_array(F.collect_list(F.struct("place", "id", "text"))).alias(
        "hits"
    )
    full_context = F.array_join("hits.text", _SEPARATOR)
    return (
        hits.join(documents, "id")
        .groupBy("query_id")
        .agg(ranked_hits)
        .select(
            "query_id",
            F.array_join(F.col("hits.id").cast("array<string>"), ",").alias("ids"),
            F.substring(full_context, 1, max_chars).alias("context"),
            (F.length(full_context) > max_chars).alias("truncated"),
        )
    )
