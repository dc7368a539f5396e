"""Benchmark decontamination: find and remove the passages that training documents share with test items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The items are compiled into a
suffix automaton and broadcast, so documents are scanned within their partitions. A match counts once it is at least
`window` words long or covers a whole item.

A benchmark larger than `block_bytes` is split into blocks, each with its own automaton and scan. Only the hits from
earlier scans are materialized and joined into the final scan, so the result is independent of the number of blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from snapsync.llm.automaton import SuffixAutomaton
from snapsync.llm.batches import (
    iter_bytes,
    merge_spans,
    chunk_text,
    replace_spans,
    values,
)
from snapsync.llm.frames import (
    assign_weighted_blocks,
    text_column,
    unique_column_name,
    with_edited_text,
)
from snapsync.scratch import materialize, save
from snapsync.session import union_all

WINDOW = 13
MAX_COVERAGE = 0.05
BLOCK_BYTES = 2 << 20

_BYTES_PER_ITEM = 32
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_OVERLAP_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("longest_match", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("remainder", pa.string()),
    ]
)


def _iter_words(text: bytes) -> Iterator[bytes]:
    return chain.from_iterable(
        map(bytes.split, chunk_text(text.translate(_NORMALIZATION_TABLE)))
    )


def _add_char_offsets(
    text: str, spans: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Append start and end code point offsets to each word span."""
    boundary_indices = {i for first, end in spans for i in (first, end - 1)}
    offsets = {
        i: word.span()
        for i, word in enumerate(_WORD_PATTERN.finditer(text))
        if i in boundary_indices
    }
    return [
        (first, end, offsets[first][0], offsets[end - 1][1]) for first, end in spans
    ]


def _compute_overlap(
    automaton: SuffixAutomaton, data: bytes, prior_hits: list[dict]
) -> tuple:
    n_words, spans, item_ids, longest_match = automaton.scan(_iter_words(data))
    for hits in prior_hits:
        spans += [(span["first_word"], span["end_word"]) for span in hits["spans"]]
        item_ids.update(hits["item_ids"])
        longest_match = max(longest_match, hits["longest_match"])
    if not spans:
        return n_words, 0, 0, [], [], None
    text, spans = data.decode(errors="replace"), merge_spans(spans)
    spans_with_offsets = _add_char_offsets(text, spans)
    remainder = replace_spans(text, [span[2:] for span in spans_with_offsets], "")
    return (
        n_words,
        sum(end - first for first, end in spans),
        longest_match,
        sorted(item_ids - {None}),
        spans_with_offsets,
        remainder,
    )


def _scan(
    broadcast_automaton: Broadcast, text: Column, prior_hits: Column | None = None
) -> Column:
    @F.arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def scan_overlap(texts: pa.Array, prior_hit_lists: pa.Array) -> pa.Array:
        automaton = SuffixAutomaton(*broadcast_automaton.value)
        rows = zip(iter_bytes(texts), values(prior_hit_lists), strict=True)
        return pa.array(
            [_compute_overlap(automaton, data, hits or []) for data, hits in rows],
            _OVERLAP_TYPE,
        )

    # Mark the UDF nondeterministic, or Spark evaluates it once for a filter on its result and again for the projection.
    return scan_overlap.asNondeterministic()(
        text, F.lit(None).cast("array<int>") if prior_hits is None else prior_hits
    )


def _split_benchmark(
    benchmark: DataFrame, item_id: str, item_text: str, block_bytes: int
) -> list[DataFrame]:
    """Deduplicate the items and split them into one or more blocks of at most `block_bytes` plus one item."""
    items_df = benchmark.select(
        text_column(item_id).alias("id"), text_column(item_text).alias("text")
    ).where("text <> ''")
    item_bytes = F.octet_length("text").cast("long") + _BYTES_PER_ITEM
    distinct_items = save(items_df.distinct(), n_bytes=F.sum(item_bytes))
    if (distinct_items.metrics["n_bytes"] or 0) <= block_bytes:
        return [distinct_items.rows]
    blocks_df = materialize(
        assign_weighted_blocks(
            distinct_items.rows, ["id", "text"], item_bytes, block_bytes
        )
    )
    return [
        blocks_df.where(F.col("block") == block)
        for (block,) in blocks_df.select("block").distinct().collect()
    ]


def _broadcast_automaton(block_df: DataFrame, window: int) -> Broadcast:
    items = block_df.toArrow()
    words = [list(_iter_words(data)) for data in iter_bytes(items["text"])]
    automaton = SuffixAutomaton.of(
        list(zip(values(items["id"]), words, strict=True)), window
    )
    return block_df.sparkSession.sparkContext.broadcast(tuple(automaton))


def _with_overlap(
    docs: DataFrame, overlap_col: str, text: str, blocks: list[DataFrame], window: int
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    if len(blocks) == 1:
        return docs.withColumn(
            overlap_col,
            _scan(_broadcast_automaton(blocks[0], window), text_column(text)),
        )
    digest = F.unhex(F.sha2(text_column(text), 256))
    join_key = unique_column_name(docs, "text_digest")
    hit_dfs = []
    for block_df in blocks[1:]:
        automaton = _broadcast_automaton(block_df, window)
        hits_df = docs.select(
            digest.alias(join_key), _scan(automaton, text_column(text)).alias("hits")
        ).where("hits.n_hit > 0")
        hit_dfs.append(
            materialize(
                hits_df.withColumn(
                    "hits", F.col("hits").dropFields("remainder")
                ).distinct()
            )
        )
        automaton.destroy()
    prior_hits_df = materialize(
        union_all(hit_dfs)
        .groupBy(join_key)
        .agg(F.collect_list("hits").alias(overlap_col))
    )
    joined_df = (
        docs.withColumn(join_key, digest)
        .join(prior_hits_df, join_key, "left")
        .drop(join_key)
    )
    return joined_df.withColumn(
        overlap_col,
        _scan(
            _broadcast_automaton(blocks[0], window),
            text_column(text),
            F.col(overlap_col),
        ),
    )


def _is_contaminated(overlap: Column, max_coverage: float) -> Column:
    threshold = Fraction(max_coverage).limit_denominator()
    return (overlap["n_hit"] > 0) & (
        overlap["n_hit"] * threshold.denominator
        >= overlap["n_words"] * threshold.numerator
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW,
    max_coverage: float = MAX_COVERAGE,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    - `n_words` and `n_hit`: the total word count and the number of words covered by a benchmark n-gram. An n-gram is
      `window` consecutive words of an item, or the whole item if it is shorter.
    - `spans`: the maximal runs of matched words, as half-open word and code point ranges.
    - `longest_match`: the length in words of the longest contiguous match with a single item.
    - `item_ids`: the distinct ids of items with a matching n-gram, as sorted strings.
    - `contaminated`: whether any words match and they make up at least `max_coverage` of all words.

    A null or empty text has no words, and long texts are not truncated. Duplicate rows get identical results. Items
    without words match nothing, items with identical words are all listed, and an item with a null id is matched but
    not listed. An empty benchmark produces no matches, and an empty corpus returns no rows.
    """
    overlap_col = unique_column_name(docs, "overlap")
    scanned_df = _with_overlap(
        docs,
        overlap_col,
        text,
        _split_benchmark(benchmark, item_id, item_text, block_bytes),
        window,
    )
    output_cols = {
        field: F.col(overlap_col)[field]
        for field in ("n_words", "n_hit", "spans", "longest_match", "item_ids")
    }
    return scanned_df.withColumns(
        {
            **output_cols,
            "contaminated": _is_contaminated(F.col(overlap_col), max_coverage),
        }
    ).drop(overlap_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW,
    max_coverage: float = MAX_COVERAGE,
    text: str = "text",
    length: str | None = "n_chars",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, and remove matched spans from the rest.

    All columns are preserved, and rows without a match, including null texts, are unchanged. The `length` column, if
    present, is updated to the new character count. Words that become adjacent after a removal are not rescanned.
    """
    overlap_col = unique_column_name(docs, "overlap")
    scanned_df = _with_overlap(
        docs,
        overlap_col,
        text,
        _split_benchmark(benchmark, item_id, item_text, block_bytes),
        window,
    )
    uncontaminated_df = scanned_df.where(
        ~_is_contaminated(F.col(overlap_col), max_coverage)
    )
    return with_edited_text(
        uncontaminated_df, F.col(overlap_col)["remainder"], text, length
    ).drop(overlap_col)
