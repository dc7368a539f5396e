from dataclasses import replace

import pytest

from snapsync.film import GENRES
from snapsync.operators.normalize import assign_ids
from snapsync.plans.dimensions import ListTables
from snapsync.session import create_local_df
from tests.support import collect_sorted, settings

GENRE_ROWS = [
    ("tt01", "Drama"),
    ("tt02", "Comedy, Drama"),
    ("tt03", "Action,Comedy,Drama,War"),
    ("tt04", "News,,News"),
    ("tt05", "\\N"),
    ("tt06", ""),
    ("tt07", None),
    ("tt09", "x" * 65),
]


@pytest.mark.parametrize(("folded", "respelled_id"), [(False, 6), (True, 3)])
def test_extend_preserves_existing_ids_and_bridge_rows(
    spark, store, folded, respelled_id
):
    tables = ListTables(
        store, replace(GENRES, dimension=replace(GENRES.dimension, folded=folded))
    ).create()

    def extend_tables(rows):
        return tables.extend(
            create_local_df(spark, rows, "tconst string, genres string")
        )

    assert extend_tables(GENRE_ROWS) == 7
    assert extend_tables(GENRE_ROWS) == 0
    assert extend_tables([("tt01", "Adventure"), ("tt08", "dráma")]) == 2
    dimension_rows = collect_sorted(
        tables.dimension.table.read(), "genre_id", "genre_name"
    )
    assert dimension_rows[:5] == [
        (1, "Action"),
        (2, "Comedy"),
        (3, "Drama"),
        (4, "News"),
        (5, "Adventure"),
    ]
    bridge_rows = collect_sorted(
        tables.read().filter("tconst IN ('tt01', 'tt08')"), "tconst", "genre_id"
    )
    assert bridge_rows == [("tt01", 3), ("tt01", 5), ("tt08", respelled_id)]
    assert collect_sorted(tables.too_long.read(), "tconst", "token") == [
        ("tt09", "x" * 65)
    ]


def test_assigns_ids_in_code_point_order_across_partitions(spark):
    names = [
        f"{prefix}{n}" for prefix in ("a", "Z", "é", "ｚ", "🎬") for n in range(400)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        dimension_df = assign_ids(
            create_local_df(spark, zip(names), "genre_name string"),
            GENRES.dimension,
            last_id=50,
        )
    assert collect_sorted(dimension_df) == list(enumerate(sorted(names), start=51))
