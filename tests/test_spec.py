import pytest

from snapsync import FeedSpec, Field, TableSpec
from snapsync.film import CREDITS, FEED, GENRES, RATINGS


def test_film_feed():
    assert len(FEED.table_names) == 8
    assert CREDITS.file_name == "title.principals.tsv.gz"
    assert RATINGS.payload == ("averagerating", "numvotes")


@pytest.mark.parametrize(
    "declare",
    [
        lambda: TableSpec("../other", (Field("id"),), ("id",)),
        lambda: TableSpec("items", (Field("id; DROP"),), ("id; drop",)),
        lambda: TableSpec("items", (Field("id"), Field("ID")), ("id",)),
        lambda: TableSpec("items", (Field("id"),), ()),
        lambda: TableSpec("items", (Field("id"),), ("code",)),
        lambda: TableSpec("items", (Field("id"), Field("row_hash")), ("id",)),
        lambda: FeedSpec((RATINGS, RATINGS)),
        lambda: FeedSpec((RATINGS,), (GENRES,)),
    ],
)
def test_invalid_specs_are_rejected(declare):
    with pytest.raises(ValueError):
        declare()
