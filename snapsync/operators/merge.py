"""Change detection and upserts for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.functions.cells import concat_cells
from snapsync.functions.hashing import fingerprint
from snapsync.functions.text import fold
from snapsync.spec import CELLS_HASH, MATCH_KEY, ROW_HASH, TableSpec

CHANGE_CLASS = "change_class"
IS_WRITTEN = f"{CHANGE_CLASS} <> 'unchanged'"


def _cast_to_string(spec: TableSpec, columns: Sequence[str]) -> list[Column | str]:
    return [
        name if name in spec.text_columns else F.col(name).cast("string")
        for name in columns
    ]


def fingerprint_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add `row_hash`, the fingerprint of all declared columns, including the key."""
    return df.withColumn(ROW_HASH, fingerprint(_cast_to_string(spec, spec.columns)))


def with_cells_hash(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add `cells_hash`. Unlike the fingerprint it also changes when a separator moves from one cell to the next."""
    return df.withColumn(
        CELLS_HASH,
        F.xxhash64(*(part for name in spec.columns for part in (F.isnull(name), name))),
    )


def with_match_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the normalized (folded) match key if the table spec enables `folded_key`."""
    return (
        df.withColumn(MATCH_KEY, fold(concat_cells(_cast_to_string(spec, spec.key))))
        if spec.folded_key
        else df
    )


def prefix_columns(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], prefix: str
) -> DataFrame:
    """Select one side of a comparison: the key, `<prefix>_<column>` for each column, and `<prefix>_exists`.

    Hints a sort-merge join, because both sides grow with the table and are usually already sorted by key.
    """
    renamed = (f"`{name}` AS `{prefix}_{name}`" for name in columns)
    return df.selectExpr(
        *(f"`{name}`" for name in key), *renamed, f"true AS {prefix}_exists"
    ).hint("merge")


def detect_changes(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    guard: Sequence[str] = (ROW_HASH,),
    how: str = "left",
) -> DataFrame:
    """Add `change_class` to each incoming row: `new`, `changed` or `unchanged`, comparing only the `guard` columns.

    Both sides must have one row per key. The other columns of `stored` are added as `stored_<column>`; Spark prunes
    the unused ones. With `how="full"`, stored keys missing from `incoming` are kept, with null incoming values.
    """
    value_columns = [name for name in stored.columns if name not in key]
    is_unchanged = " AND ".join(f"`{name}` <=> `stored_{name}`" for name in guard)
    change_class = f"CASE WHEN stored_exists IS NULL THEN 'new' WHEN {is_unchanged} THEN 'unchanged' ELSE 'changed' END"
    joined = incoming.join(
        prefix_columns(stored, key, value_columns, "stored"), list(key), how
    )
    return joined.withColumn(CHANGE_CLASS, F.expr(change_class)).drop("stored_exists")


def filter_changed_rows(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    guard: Sequence[str] = (ROW_HASH,),
) -> DataFrame:
    """Return the new and changed rows from `detect_changes`, which an upsert has to write."""
    return detect_changes(incoming, stored, key, guard).filter(IS_WRITTEN)


def filter_newer_rows(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return incoming rows with a new key or a greater `order_by` value than the stored row. Nulls sort first."""
    incoming_fields, stored_fields = (
        ", ".join(f"`{prefix}{name}` AS `{name}`" for name in order_by)
        for prefix in ("", "stored_")
    )
    joined = incoming.join(
        prefix_columns(stored, key, order_by, "stored"), list(key), "left"
    )
    return joined.filter(
        f"stored_exists IS NULL OR struct({incoming_fields}) > struct({stored_fields})"
    ).select(*incoming.columns)


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    guard: Sequence[str] = (ROW_HASH,),
) -> DataFrame:
    """Return `stored` with new keys inserted and whole rows replaced where `guard` differs. Never deletes."""
    value_columns = [name for name in stored.columns if name not in key]
    joined = prefix_columns(stored, key, value_columns, "old").join(
        prefix_columns(incoming, key, value_columns, "new"), list(key), "full"
    )
    is_unchanged = " AND ".join(f"`old_{name}` <=> `new_{name}`" for name in guard)
    keep_old = f"new_exists IS NULL OR (old_exists AND {is_unchanged})"
    merged_columns = {
        name: F.expr(f"if({keep_old}, `old_{name}`, `new_{name}`)")
        for name in value_columns
    }
    return joined.withColumns(merged_columns).select(*stored.columns)


def filter_new_keys(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `stored` (insert-or-ignore semantics)."""
    return incoming.join(stored.select(*key), list(key), "left_anti")


def join_versions(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    payload: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join two versions of a table by key, returning their payload as `old_<column>` and `new_<column>`."""
    return prefix_columns(old, key, payload, "old").join(
        prefix_columns(new, key, payload, "new"), list(key), how
    )


def build_change_records(
    old: DataFrame, new: DataFrame, key: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """Return the `insert`, `update` and `delete` CDC records from `old` to `new`, with before and after values."""
    is_unchanged = (
        " AND ".join(f"`old_{name}` <=> `new_{name}`" for name in payload) or "true"
    )
    operation = f"""
        CASE WHEN old_exists IS NULL THEN 'insert' WHEN new_exists IS NULL THEN 'delete'
             WHEN NOT ({is_unchanged}) THEN 'update' END AS operation"""
    value_columns = [f"{side}_{name}" for side in ("old", "new") for name in payload]
    records = join_versions(old, new, key, payload, "full").select(
        *key, F.expr(operation), *value_columns
    )
    return records.dropna(subset="operation")
