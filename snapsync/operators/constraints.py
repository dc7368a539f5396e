"""Validate a table's not-null, width and primary key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.functions.cells import is_blank
from snapsync.operators.clean import drop_incomplete_keys
from snapsync.operators.joins import adaptive_skew_join
from snapsync.spec import TableSpec


def _missing_key_checks(spec: TableSpec) -> dict[str, Column]:
    return {
        name: is_blank(name) if name in spec.text_columns else F.isnull(name)
        for name in spec.key
    }


def _max_width_checks(spec: TableSpec) -> dict[str, Column]:
    return {
        field.name: F.expr(f"length(`{field.name}`) > {field.width}")
        for field in spec.fields
        if field.width
    }


def has_missing_key(spec: TableSpec) -> Column:
    """Return whether any key column is null, empty or the null marker."""
    return F.array_contains(F.array(*_missing_key_checks(spec).values()), True)


def first_violation(spec: TableSpec) -> Column:
    """Why a row cannot be stored, such as `null_key:tconst` or `too_wide:genres`. Null for a sound row."""
    reasons = [
        F.when(is_violated, f"null_key:{name}")
        for name, is_violated in _missing_key_checks(spec).items()
    ]
    reasons += [
        F.when(is_violated, f"too_wide:{name}")
        for name, is_violated in _max_width_checks(spec).items()
    ]
    return F.coalesce(*reasons)


def sound_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the valid rows, for which `first_violation` is null.

    Each filter predicate checks a single column because Spark's planning time doubles with every column it references.
    """
    width_predicates = [
        f"coalesce(length(`{field.name}`), 0) <= {field.width}"
        for field in spec.fields
        if field.width
    ]
    return drop_incomplete_keys(df, spec).filter(
        " AND ".join(width_predicates) or "true"
    )


def find_cell_violations(
    df: DataFrame, spec: TableSpec, keep: Sequence[str]
) -> DataFrame:
    """Return one row per missing-key or width violation, with `keep`, `column_name`, `violation` and `n_chars`."""

    def build_violation(name: str, violation: str, n_chars: str) -> Column:
        return F.expr(
            f"struct('{name}' AS column_name, '{violation}' AS violation, {n_chars} AS n_chars)"
        )

    violations = [
        F.when(is_violated, build_violation(name, "null_key", "int(NULL)"))
        for name, is_violated in _missing_key_checks(spec).items()
    ]
    violations += [
        F.when(is_violated, build_violation(name, "too_wide", f"length(`{name}`)"))
        for name, is_violated in _max_width_checks(spec).items()
    ]
    invalid_rows = df.filter(F.isnotnull(first_violation(spec)))
    return invalid_rows.select(*keep, F.inline(F.array_compact(F.array(*violations))))


def find_superseded_rows(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return duplicates that are superseded by a row with the same `key` and a greater `order_by` value."""
    duplicate_keys = (
        df.groupBy(*key)
        .agg(F.max(order_by).alias("_last"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    return (
        adaptive_skew_join(df, duplicate_keys, key)
        .filter(f"`{order_by}` < _last")
        .select(*df.columns)
    )
