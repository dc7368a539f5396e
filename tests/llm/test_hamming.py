import random

import numpy as np
import pytest

from snapsync.llm import multi_index
from snapsync.llm.hamming import find_nearest_codes, binary_quantize
from snapsync.llm.multi_index import MultiIndex
from snapsync.llm.queries import HAMMING_NEIGHBOURS_SQL, hamming_neighbours
from snapsync.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted, run_sql


def make_codes_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, code binary").coalesce(2)
    )


@pytest.mark.parametrize(
    ("n_codes", "n_bytes", "k"),
    [(1, 1, 3), (7, 3, 10), (900, 2, 5), (2000, 8, 10), (300, 17, 4)],
)
def test_index_search_matches_full_scan(n_codes, n_bytes, k, monkeypatch):
    monkeypatch.setattr(multi_index, "_CELLS_AT_ONCE", 500)
    rng = np.random.default_rng(n_codes)
    codes, queries = (
        rng.integers(0, 256, (n, n_bytes), np.uint8) for n in (n_codes, 25)
    )
    codes[::3, 0], queries[0], queries[1] = 0, codes[-1], ~codes[0]
    distance_matrix = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    distances, row_indices = MultiIndex(codes).search(queries, k)
    assert (row_indices == distance_matrix.argsort(axis=1, kind="stable")[:, :k]).all()
    assert (distances == np.sort(distance_matrix, axis=1)[:, :k]).all()


def test_search_stops_early_once_radius_covers_nearest_neighbour():
    codes = np.random.default_rng(0).integers(0, 256, (50_000, 8), np.uint8)
    index = MultiIndex(codes)
    distances, row_indices = index.search(
        codes[:100] ^ np.array([1, 0, 1, 0, 1, 0, 1, 0], np.uint8), 1
    )
    assert (distances == 4).all() and (row_indices[:, 0] == np.arange(100)).all()
    assert index.n_verified < 100 * len(codes) / 1000


def test_handles_ties_duplicates_and_invalid_codes_across_shards(spark):
    rng = random.Random(5)
    valid_rows = [
        (vec_id, b"\0\0" if vec_id % 3 == 0 else rng.randbytes(2))
        for vec_id in range(150)
    ]
    valid_rows += [valid_rows[1], (None, valid_rows[1][1])]
    invalid_rows = [(200, None), (201, b""), (202, b"too long")]
    queries = valid_rows[:12] + valid_rows[-2:]
    expected = []
    for query_id, query in queries:
        distances = [
            (
                (int.from_bytes(query) ^ int.from_bytes(code)).bit_count(),
                vec_id is None,
                vec_id,
            )
            for vec_id, code in valid_rows
        ]
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, _, vec_id) in enumerate(sorted(distances)[:4], 1)
        ]
    input_dfs = make_codes_df(spark, queries + invalid_rows), make_codes_df(
        spark, valid_rows + invalid_rows
    )
    neighbours_df = find_nearest_codes(
        *input_dfs, n_bits=16, k=4, shard_rows=30, query_block_rows=4
    )
    assert sorted(collect_sorted(neighbours_df), key=str) == sorted(expected, key=str)


def test_handles_empty_inputs(spark):
    codes_df = make_codes_df(spark, [(1, b"a")])
    empty_df = make_codes_df(spark, [])
    assert (
        find_nearest_codes(codes_df, empty_df, n_bits=8).isEmpty()
        and find_nearest_codes(empty_df, codes_df, n_bits=8).isEmpty()
    )


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.5, -0.0], [1.0], None]
    vectors_df = create_local_df(
        spark, enumerate(vectors), "number int, vector array<float>"
    )
    assert collect_sorted(
        vectors_df.select("number", binary_quantize("vector", 8))
    ) == [(0, bytes([0b10000110])), (1, None), (2, None)]


def test_report_matches_reference_sql(spark, catalogue):
    assert_same_rows(
        hamming_neighbours(spark, catalogue).toArrow(),
        run_sql(HAMMING_NEIGHBOURS_SQL, catalogue),
    )
