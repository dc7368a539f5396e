"""Column expressions for null handling and strict type conversion of string values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for null values in the dump files.
NULL_MARKER = "\\N"

_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"
_RATING_PATTERN = r"\A[0-9]{1,2}\.[0-9]\z"


def _is_not_in(name: str, *values: str) -> Column:
    return F.expr(f"`{name}` NOT IN ({', '.join(map(repr, values))})")


def has_value(name: str) -> Column:
    """Return a filter for values that are not null, empty or the null marker. Supports Parquet predicate pushdown."""
    return _is_not_in(name, "", NULL_MARKER)


def marker_to_null(name: str) -> Column:
    """Replace exact matches of the null marker with null. Empty strings and embedded markers are preserved."""
    return F.when(_is_not_in(name, NULL_MARKER), F.expr(f"`{name}`"))


def blank_to_null(name: str) -> Column:
    """Replace empty strings and exact matches of the null marker with null."""
    return F.when(has_value(name), F.expr(f"`{name}`"))


def is_blank(name: str) -> Column:
    """Check whether a value is null, empty or the null marker."""
    return F.isnull(name) | ~has_value(name)


def to_integer(cell: Column | str) -> Column:
    """Parse one to nine ASCII digits as an integer. Signs, whitespace, exponents and any other text yield null."""
    return F.regexp_substr(cell, F.lit(_INTEGER_PATTERN)).cast("int")


def parse_rating(cell: Column | str) -> Column:
    """Parse a rating such as `7.5` as a decimal, so sums are independent of row order. Invalid input yields null."""
    return F.regexp_substr(cell, F.lit(_RATING_PATTERN)).cast("decimal(3,1)")


def to_flag(cell: Column | str) -> Column:
    """Parse `1` as true and `0` as false. Anything else yields null."""
    return F.regexp_substr(cell, F.lit(r"\A[01]\z")).cast("boolean")


def exact_mean(rating: Column | str) -> Column:
    """Aggregate a decimal column to its double-precision mean, computed from the exact sum."""
    return F.try_divide(F.sum(rating).cast("double"), F.count(rating))


def concat_cells(
    cells: Iterable[Column | str], separator: str = "\t", null_as: str = NULL_MARKER
) -> Column:
    """Concatenate string columns, substituting `null_as` for nulls, which `concat_ws` would otherwise skip."""
    null_placeholder = F.lit(null_as)
    return F.concat_ws(
        separator, *(F.coalesce(cell, null_placeholder) for cell in cells)
    )
