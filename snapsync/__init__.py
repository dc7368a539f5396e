"""Keep analytics tables in sync with periodic snapshot dumps, on Apache Spark."""

from snapsync.session import build_session
from snapsync.sources.delivery import Delivery, as_snapshot
from snapsync.sources.store import Store
from snapsync.spec import DimensionSpec, FeedSpec, Field, ListSpec, TableSpec

__all__ = [
    "Delivery",
    "DimensionSpec",
    "FeedSpec",
    "Field",
    "ListSpec",
    "Store",
    "TableSpec",
    "as_snapshot",
    "build_session",
]
