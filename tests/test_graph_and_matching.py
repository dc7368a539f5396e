"""Tests for the graph, set overlap and edit distance operators against brute-force results."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from snapsync import session
from snapsync.operators import fuzzy, graph, joins
from snapsync.operators.fuzzy import find_fuzzy_matches, find_closest_matches
from snapsync.operators.graph import (
    connected_components,
    find_roots,
    shortest_distances,
)
from snapsync.operators.joins import tiled_join
from snapsync.operators.overlap import find_recurring_pairs, find_similar_sets
from snapsync.scratch import materialize
from snapsync.session import create_local_df
from tests.support import edit_distance, collect_sorted, settings

MEMBERSHIPS_SCHEMA = "member int, group int"


def make_chain_memberships(members, first_group):
    edges = zip(members, members[1:], strict=False)
    return [
        (member, group)
        for group, edge in enumerate(edges, start=first_group)
        for member in edge
    ]


def test_connected_components_handles_long_chains_star_and_isolated_node(spark):
    shuffled = random.Random(1).sample(range(500), 500)
    components = [shuffled, list(range(1000, 1200)), list(range(2000, 2300)), [3000]]
    rows = (
        make_chain_memberships(components[0], 0)
        + make_chain_memberships(components[1], 1000)
        + [(member, 2000) for member in components[2]]
        + [(3000, 3000)]
    )
    actual = defaultdict(set)
    for row in connected_components(
        create_local_df(spark, rows, MEMBERSHIPS_SCHEMA)
    ).collect():
        actual[row.component].add(row.member)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, components))


def test_connected_components_balances_partitions_with_high_degree_node(spark):
    memberships = spark.range(400_000).selectExpr(
        "if(id % 8 = 0, 0, id % 1000) AS member", "id DIV 8 AS group"
    )
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        labelled = connected_components(memberships).withColumn(
            "task", F.spark_partition_id()
        )
        _, components, sizes = zip(
            *labelled.groupBy("task", "component").count().collect(), strict=True
        )
    assert (len(set(components)), sum(sizes)) == (1, 400_000)
    assert max(sizes) < 1.5 * 400_000 / spark.sparkContext.defaultParallelism


def test_sliced_join_splits_hot_key_and_preserves_all_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "SLICE_ROWS", 20)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    facts = spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 90, 7)) AS k"
    )
    dimension = spark.range(60).selectExpr("id AS k", "-id AS v")
    joined = joins.sliced_join(facts, dimension, "k", 3000)
    assert collect_sorted(joined) == collect_sorted(facts.join(dimension, "k", "left"))
    assert (
        max(n for _, n in joined.groupBy(F.spark_partition_id()).count().collect())
        < 500
    )


def test_shortest_distances_traverses_chain_attached_to_large_group(spark):
    rows = (
        [(member, 0) for member in range(40)]
        + [(7, 1), (9, 1), (100, 1)]
        + make_chain_memberships([100, 101, 102], 2)
        + [(500, 9)]
    )
    distances = shortest_distances(
        create_local_df(spark, rows, MEMBERSHIPS_SCHEMA),
        spark.sql("SELECT 0 AS member"),
    )
    expected_chain = [(100, 2, 7), (101, 3, 100), (102, 4, 101)]
    assert collect_sorted(distances) == [
        (0, 0, None),
        *((member, 1, 0) for member in range(1, 40)),
        *expected_chain,
    ]


def test_find_roots_handles_deep_chains_and_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(1, 70)]
    other_edges = [
        (100, None),
        (101, 100),
        (200, 200),
        (300, 301),
        (301, 302),
        (302, 300),
        (303, 300),
    ]
    expected = [(node, 0, node, False) for node in range(1, 70)] + [
        (100, 100, 0, False),
        (101, 100, 1, False),
    ]
    expected += [(node, None, None, True) for node in (200, 300, 301, 302, 303)]
    assert (
        collect_sorted(
            find_roots(
                create_local_df(
                    spark, chain_edges + other_edges, "node int, parent int"
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_find_similar_sets_matches_brute_force(spark, threshold):
    rng = random.Random(2)
    sets = [{0, *rng.sample(range(14), rng.randint(1, 10))} for _ in range(150)] + [
        {0, 1, 2, 3, 4}
    ] * 30
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 3
        and Fraction(len(left & right), len(left | right)) >= threshold
    ]
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    assert (
        collect_sorted(
            find_similar_sets(
                create_local_df(spark, rows, "set_id int, element int"), threshold, 3
            )
        )
        == expected
    )


def test_find_recurring_pairs_avoids_pair_explosion_in_large_group(spark):
    rng = random.Random(3)
    groups = {
        (group, rng.randrange(25)): {0, *rng.sample(range(40), rng.randint(0, 4))}
        for group in range(90)
    }
    large_group = spark.range(200_000).selectExpr(
        "int(id) AS member", "-1 AS group", "-1 AS family"
    )
    families_by_pair = defaultdict(lambda: [-1])
    for (_, family), members in groups.items():
        for pair in combinations(sorted(members), 2):
            families_by_pair[pair].append(family)
    memberships = create_local_df(
        spark,
        [(m, *group_key) for group_key, ms in groups.items() for m in ms],
        f"{MEMBERSHIPS_SCHEMA}, family int",
    )
    expected = sorted(
        (*pair, len(families), len(set(families)))
        for pair, families in families_by_pair.items()
    )
    assert (
        collect_sorted(find_recurring_pairs(memberships.union(large_group))) == expected
    )


def test_find_fuzzy_matches_returns_all_pairs_within_two_edits(spark):
    rng = random.Random(4)

    def mutate(text):
        pos = rng.randint(0, len(text))
        return (
            text[:pos] + rng.choice(["", "a", "🎬"]) + text[pos + rng.randint(0, 1) :]
        )

    short_names = {
        "".join(letters)
        for length in range(6)
        for letters in product("a🎬", repeat=length)
    }
    long_names = [
        "".join(rng.choices("abcé ", k=length)) for length in [*range(6, 30), 700]
    ]
    names = short_names | set(long_names)
    terms = (
        short_names
        | {mutate(mutate(text)) for text in long_names * 20}
        | {mutate(mutate(mutate(text))) for text in long_names * 3}
    )
    expected = sorted(
        (t, n, edit_distance(t, n, 2))
        for t in terms
        for n in names
        if edit_distance(t, n, 2) <= 2
    )
    actual = find_fuzzy_matches(
        create_local_df(spark, zip(terms), "term string"),
        create_local_df(spark, zip(names), "name string"),
    )
    assert collect_sorted(actual) == expected


def test_find_closest_matches_handles_short_names_with_shared_signatures(
    spark, monkeypatch
):
    monkeypatch.setattr(
        fuzzy, "tiled_join", lambda *args: tiled_join(*args, tile_rows=8)
    )
    names = [f"a{second}{third}" for second in "bcdefg" for third in "bcdefg"]
    terms = ["abb", "abz", "zbb", "ab", "abbb", "azz", "a", "zzz", "zabbz", ""]
    distances = [
        (term, name, edit_distance(term, name, 2)) for term in terms for name in names
    ]
    min_distances = {
        term: min(distance for other, _, distance in distances if other == term)
        for term in terms
    }
    input_dfs = create_local_df(spark, zip(terms), "term string"), create_local_df(
        spark, zip(names), "name string"
    )
    actual = find_closest_matches(*input_dfs)
    assert collect_sorted(actual) == sorted(
        match for match in distances if match[2] == min_distances[match[0]] <= 2
    )


def test_shortest_distances_prunes_visited_edges_on_long_chain(spark, monkeypatch):
    pruned = []
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda edges: pruned.append(materialize(edges)) or pruned[-1],
    )
    memberships = create_local_df(
        spark, make_chain_memberships(list(range(10)), 0), MEMBERSHIPS_SCHEMA
    )
    distances = shortest_distances(memberships, spark.sql("SELECT 0 AS member"))
    assert collect_sorted(distances, "member", "distance") == [
        (member, member) for member in range(10)
    ]
    assert len(pruned) >= 3 and pruned[-1].count() <= 3
