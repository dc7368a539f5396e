import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapsync.llm import jaccard
from snapsync.llm.jaccard import drop_near_duplicates, jaccard_components
from snapsync.llm.queries import near_duplicate_components
from snapsync.llm.shingles import PrefixIndex, SimilaritySpec, hash_shingles
from snapsync.session import create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    brute_force_components,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted


def collect_components(components_df):
    return [
        row[1:]
        for row in collect_sorted(
            components_df, "doc_id", "n_shingles", "component_id", "n_links"
        )
    ]


def generate_near_duplicate_chains(rng):
    """Generate chains of texts of varying length by repeated small edits, so many pairs are near a similarity threshold."""
    texts, boilerplate = [], words(rng, 12)
    for length in (1, 2, 3, 4, 6, 9, 14, 22, 40, 70, 150, 400):
        tokens = words(rng, length, vocabulary=60) + boilerplate * (length > 20)
        for _ in range(14):
            texts.append(" ".join(tokens))
            for _ in range(rng.randrange(2 + length // 60)):
                position = rng.randrange(len(tokens) + 1)
                tokens = (
                    tokens[:position]
                    + words(rng, rng.randrange(3), vocabulary=60)
                    + tokens[position + rng.randrange(2) :]
                )
    return rng.sample(texts, len(texts))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 24), min_size=1), min_size=1, max_size=9),
    st.sampled_from(["0.3", "0.5", "0.8", "1"]),
)
def test_prefix_index_yields_each_similar_pair_exactly_once(token_sets, threshold):
    token_sets = sorted(token_sets + [tokens | {25} for tokens in token_sets], key=len)
    shingle_hashes = [
        hash_shingles(" ".join(map(str, tokens)).encode(), 1) for tokens in token_sets
    ]
    index = PrefixIndex(
        shingle_hashes, np.arange(16) % 3, SimilaritySpec(1, float(threshold))
    )
    pairs = combinations(range(len(token_sets)), 2)
    expected_pairs = [
        (a, b)
        for a, b in pairs
        if len(token_sets[a] & token_sets[b])
        >= Fraction(threshold) * len(token_sets[a] | token_sets[b])
    ]
    assert (
        sorted(
            (match_id, probe_id)
            for probe_id, match_ids in index.links()
            for match_id in match_ids
        )
        == expected_pairs
    )


@pytest.mark.parametrize(
    ("size", "threshold", "block_shingles"),
    [(3, "0.9", 1 << 19), (5, "0.8", 1500), (1, "0.5", 4000)],
)
def test_components_and_link_counts_match_brute_force(
    spark, size, threshold, block_shingles
):
    texts = [
        *generate_near_duplicate_chains(random.Random(size)),
        None,
        "",
        " \n",
        None,
        "Ab\tCD",
        "ab cd",
        "É",
        "é",
    ]
    similarity = SimilaritySpec(size, float(threshold))
    components_df = jaccard_components(
        documents(spark, texts),
        similarity,
        count_bits=12,
        block_shingles=block_shingles,
    )
    assert collect_components(components_df) == brute_force_components(
        texts, size, threshold
    )


def test_large_near_duplicate_cluster_is_tiled_without_materializing_pairs(
    spark, monkeypatch
):
    rng = random.Random(3)
    assignment_dfs = []
    assign_tiles = jaccard._visits
    base_tokens = words(rng, 120)
    shared_prefix = words(rng, 30)
    near_duplicates = [
        " ".join([*base_tokens[: n % 120], f"own{n}", *base_tokens[n % 120 + 1 :]])
        for n in range(200)
    ]
    texts = (
        near_duplicates
        + [" ".join(base_tokens)] * 200
        + [" ".join(shared_prefix + words(rng, 90)) for _ in range(200)]
    )
    monkeypatch.setattr(
        jaccard,
        "_visits",
        lambda *args: assignment_dfs.append(assign_tiles(*args)) or assignment_dfs[0],
    )
    components_df = jaccard_components(
        documents(spark, texts), count_bits=16, block_shingles=20_000
    )
    assert collect_components(components_df) == brute_force_components(texts, 5, "0.8")
    tile_counts = assignment_dfs[0].groupBy("block", "other_block").count().collect()
    assert len(tile_counts) > 1 and max(row["count"] for row in tile_counts) <= 55
    assert sum(row["count"] for row in tile_counts) <= 201 * 4


def test_deduplication_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rng = random.Random(4)
    long_text = " ".join(words(rng, 250_000))
    short_text = " ".join(words(rng, 30))
    same_prefix_text = (
        f"{long_text[: len(long_text) // 2]} {' '.join(words(rng, 125_000))}"
    )
    expected_rows = [
        (1, long_text),
        (3, same_prefix_text),
        (4, short_text),
        (4, "same id"),
        (None, "no id"),
        (7, None),
        (7, None),
        (8, ""),
    ]
    duplicate_rows = [
        (2, f"{long_text} more"),
        (4, short_text),
        (5, short_text.upper()),
        (None, short_text),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(
            spark, duplicate_rows + expected_rows, "doc_id bigint, text string"
        ).coalesce(2)
    )
    deduped_df = drop_near_duplicates(docs_df, count_bits=12)
    assert sorted(collect_sorted(deduped_df, "doc_id", "text"), key=str) == sorted(
        expected_rows, key=str
    )
    assert deduped_df.dtypes == docs_df.dtypes
    assert_conflicting_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, []), count_bits=12).isEmpty()


def test_report_matches_brute_force(spark, catalogue):
    docs = sorted(table(catalogue, "documents"), key=lambda doc: doc["doc_id"])
    reference_results = brute_force_components([doc["text"] for doc in docs], 3, "0.9")
    expected = [
        (n_shingles, docs[root_index]["doc_id"], n_links)
        for n_shingles, root_index, n_links in reference_results
    ]
    assert collect_components(near_duplicate_components(spark, catalogue)) == expected


def replace_random_words(rng, tokens, n_edits):
    edit_positions = set(rng.sample(range(len(tokens)), n_edits))
    return [
        f"x{rng.getrandbits(40)}" if position in edit_positions else token
        for position, token in enumerate(tokens)
    ]


@pytest.fixture
def passes(monkeypatch):
    """Record (document-to-tile assignment count, linked node count) for each verification pass."""
    counts, original_verify = [], jaccard._verify

    def verify_and_count(df, assignments_df, *args):
        linked_nodes_df = original_verify(df, assignments_df, *args)
        counts.append((assignments_df.count(), linked_nodes_df.count()))
        return linked_nodes_df

    monkeypatch.setattr(jaccard, "_verify", verify_and_count)
    return counts


@pytest.mark.parametrize(("min_blocks", "n_passes"), [(0, 2), (1000, 1)])
def test_both_deduplication_strategies_find_links_across_distant_blocks(
    spark, monkeypatch, passes, min_blocks, n_passes
):
    monkeypatch.setattr(jaccard, "_MIN_BLOCKS_TO_CHAIN", min_blocks)
    rng = random.Random(7)
    variants = [words(rng, 100) for _ in range(5)]
    for _ in range(300):
        variants.append(
            replace_random_words(rng, rng.choice(variants), rng.randint(1, 3))
        )
    texts = [" ".join(variant) for variant in rng.sample(variants, len(variants))]
    deduped_df = drop_near_duplicates(documents(spark, texts), block_shingles=1000)
    assert set(collect_by_id(deduped_df)) == {
        component_id for _, component_id, _ in brute_force_components(texts, 5, "0.8")
    }
    assert len(passes) == n_passes and all(n_linked for _, n_linked in passes)


def test_deduplication_chains_large_cluster_without_comparing_all_block_pairs(
    spark, passes
):
    rng = random.Random(8)
    base_tokens = words(rng, 200)
    texts = [" ".join(replace_random_words(rng, base_tokens, 1)) for _ in range(3000)]
    assert set(
        collect_by_id(
            drop_near_duplicates(documents(spark, texts), block_shingles=20_000)
        )
    ) == {0}
    assert sum(n_assignments for n_assignments, _ in passes) <= 3 * len(texts)
