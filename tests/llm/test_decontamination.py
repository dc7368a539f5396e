import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapsync.llm.automaton import SuffixAutomaton
from snapsync.llm.decontamination import decontaminate, find_contamination
from snapsync.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from snapsync.session import create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    brute_force_hits,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_sorted, run_sql

BENCHMARK_ITEM = " ".join(f"q{i}" for i in range(20))
SENTENCES = st.lists(st.sampled_from("abc"), max_size=14).map(" ".join)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string").coalesce(1)


@settings(max_examples=400, deadline=None)
@given(st.lists(SENTENCES, max_size=5), SENTENCES, st.integers(1, 5))
def test_automaton_matches_brute_force_ngram_search(items, text, window):
    automaton = SuffixAutomaton.of(
        [(item_id, item.encode().split()) for item_id, item in enumerate(items)], window
    )
    n_words, spans, item_ids, _ = automaton.scan(text.encode().split())
    hit_positions = {position for span in spans for position in range(*span)}
    assert [(n_words, hit_positions, item_ids)] == brute_force_hits(
        [text], enumerate(items), window
    )
    assert len(automaton.edges) <= 2 * sum(len(item.split()) for item in items) + 1


@pytest.mark.parametrize("block_bytes", [1 << 20, 170])
def test_edge_case_hits_are_independent_of_block_size(spark, block_bytes):
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (2, "Short, ÉTÉ item!"),
        (3, None),
        (4, "?!"),
        (None, "nameless one"),
    ]
    long_text = "filler " * 200_000 + BENCHMARK_ITEM.upper().replace(" ", " -\n")
    texts = [
        None,
        "",
        "...",
        BENCHMARK_ITEM,
        BENCHMARK_ITEM,
        BENCHMARK_ITEM[:37],
        BENCHMARK_ITEM[:41],
        "SHORT ÉtÉ_item",
        "short été item",
        long_text,
    ]
    texts += [f"nameless one {BENCHMARK_ITEM} short ÉtÉ item"]
    docs_df = with_conflicting_columns(documents(spark, texts))
    result_df = find_contamination(
        docs_df,
        with_conflicting_columns(benchmark(spark, items)),
        block_bytes=block_bytes,
    )
    rows_by_id = collect_by_id(result_df)
    for doc_id, (n_words, hit_positions, item_ids) in enumerate(
        brute_force_hits(texts, items)
    ):
        row = rows_by_id[doc_id]
        assert (row["n_words"], row["n_hit"]) == (n_words, len(hit_positions))
        assert {
            position
            for span in row["spans"]
            for position in range(span["first_word"], span["end_word"])
        } == hit_positions
        assert row["item_ids"] == sorted(map(str, item_ids - {None}))
        assert row["overlap"] == row["text_digest"] == "extra"
    assert [rows_by_id[doc_id]["longest_match"] for doc_id in range(3, 11)] == [
        20,
        20,
        0,
        13,
        3,
        0,
        20,
        20,
    ]


def test_drops_documents_at_five_percent_overlap_and_removes_spans_below_it(spark):
    filler = words(random.Random(1), 381)
    texts = [
        " ".join([*filler[:380], BENCHMARK_ITEM]),
        f"😀 ({BENCHMARK_ITEM}) " + " ".join(filler),
        " ".join(filler),
        None,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    decontaminated_df = decontaminate(docs_df, benchmark(spark, [(1, BENCHMARK_ITEM)]))
    cleaned_text = texts[1].replace(BENCHMARK_ITEM, "")
    expected = [
        (1, cleaned_text, len(cleaned_text)),
        (2, texts[2], len(texts[2])),
        (3, None, None),
    ]
    assert collect_sorted(decontaminated_df, "doc_id", "text", "n_chars") == expected
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert_conflicting_columns_preserved(decontaminated_df)


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [BENCHMARK_ITEM]), benchmark(spark, [])
    )
    assert collect_sorted(result_df, "n_words", "n_hit", "contaminated") == [
        (20, 0, False)
    ]


def test_report_matches_reference_sql(spark, catalogue):
    actual = benchmark_contamination(spark, catalogue).drop("longest_match").toArrow()
    assert_same_rows(actual, run_sql(BENCHMARK_CONTAMINATION_SQL, catalogue))
    assert any(actual["contaminated"].to_pylist())
