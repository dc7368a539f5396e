"""Column expressions for vectors stored as numeric arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm in double precision, or null if any element is null."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    """Check that a vector has the expected dimensions, only finite values and a nonzero norm."""
    return (F.size(vector) == dimensions) & squared_norm(vector).between(
        5e-324, 1.7e308
    )


def l2_normalize(vector: Column | str) -> Column:
    """Scale a nonzero vector to unit length in double precision."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x.cast("double") * x,
        lambda acc: F.transform(vector, lambda x: x / F.sqrt(acc)),
    )


def squared_distance(left: Column | str, right: Column | str) -> Column:
    return squared_norm(F.zip_with(left, right, lambda x, y: x - y))
