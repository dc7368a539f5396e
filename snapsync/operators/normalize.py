"""Normalize list columns into tokens, dimension ids and bridge table rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsync.functions.lists import json_strings, split_list
from snapsync.functions.text import fold
from snapsync.operators.joins import adaptive_skew_join
from snapsync.operators.sequences import add_row_numbers
from snapsync.spec import MATCH_KEY, DimensionSpec

_MAX_SINGLE_TASK_NAMES = 10_000


def explode_list(
    df: DataFrame,
    keep_columns: Sequence[str],
    column: str,
    max_tokens: int | None = None,
) -> DataFrame:
    """Explode a comma-separated list into rows of `keep_columns`, a 1-based `list_position` and the trimmed `token`.

    Empty entries are dropped but still count towards positions.
    """
    entries = df.select(
        *keep_columns,
        F.posexplode(split_list(column, max_tokens)).alias("_index", "_entry"),
    )
    tokens = entries.select(
        *keep_columns,
        F.expr("_index + 1 AS list_position"),
        F.expr("trim(_entry) AS token"),
    )
    return tokens.filter("token <> ''")


def explode_distinct_tokens(
    df: DataFrame, key: Sequence[str], column: str, max_tokens: int | None = None
) -> DataFrame:
    """Return one row per key and `token` with its first `list_position`. Input partitioned by key is not reshuffled."""
    tokens = explode_list(df, key, column, max_tokens)
    return tokens.groupBy(*key, "token").agg(
        F.min("list_position").alias("list_position")
    )


def distinct_tokens(
    df: DataFrame, column: str, max_tokens: int | None = None
) -> DataFrame:
    """Return the distinct `token` values of a list column."""
    return explode_list(df, [], column, max_tokens).select("token").distinct()


def explode_json_list(
    df: DataFrame, keep_columns: Sequence[str], column: str
) -> DataFrame:
    """Explode a JSON array into one row per non-empty string: `keep_columns`, `list_position`, `token` and `parsed`.

    A value that is not an array of strings and nulls is returned unchanged, at position 0 and with `parsed` false.
    """
    with_arrays = df.dropna(subset=column).select(
        *keep_columns, column, json_strings(column).alias("_strings")
    )
    elements = with_arrays.select(
        *keep_columns,
        F.isnotnull("_strings").alias("parsed"),
        F.posexplode(F.coalesce("_strings", F.array(column))).alias("_index", "token"),
    )
    position = F.expr("if(parsed, _index + 1, 0) AS list_position")
    return elements.filter("token <> ''").select(
        *keep_columns, position, "token", "parsed"
    )


def _with_match_key(df: DataFrame, column: str, spec: DimensionSpec) -> DataFrame:
    return df.withColumn(MATCH_KEY, fold(column) if spec.folded else F.col(column))


def lookup_ids(
    tokens: DataFrame, dimension: DataFrame, spec: DimensionSpec, how: str = "inner"
) -> DataFrame:
    """Add the dimension's id and stored name to each `token`. If several names match, use the smallest id."""
    lookup = _with_match_key(
        dimension.select(spec.id_column, spec.name_column), spec.name_column, spec
    )
    if spec.folded:
        min_entry = F.min(F.struct(spec.id_column, spec.name_column)).alias("least")
        lookup = lookup.groupBy(MATCH_KEY).agg(min_entry).select(MATCH_KEY, "least.*")
    return adaptive_skew_join(
        _with_match_key(tokens, "token", spec), lookup, MATCH_KEY, how
    ).drop(MATCH_KEY)


def find_new_names(
    tokens: DataFrame, dimension: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the names missing from the dimension, deduplicated by keeping the spelling that sorts first."""
    candidates = _with_match_key(tokens.select("token").distinct(), "token", spec)
    stored_keys = _with_match_key(dimension, spec.name_column, spec).select(MATCH_KEY)
    unmatched = candidates.join(stored_keys, MATCH_KEY, "left_anti")
    if not spec.folded:
        return unmatched.select(F.col("token").alias(spec.name_column))
    return (
        unmatched.groupBy(MATCH_KEY)
        .agg(F.min("token").alias(spec.name_column))
        .drop(MATCH_KEY)
    )


def assign_ids(
    names: DataFrame, spec: DimensionSpec, last_id: int = 0, n_names: int | None = None
) -> DataFrame:
    """Assign consecutive surrogate keys after `last_id` to distinct names, in code point order.

    If `n_names` is given and small, the names are numbered in a single task, which avoids a range sort and a write.
    """
    if n_names is not None and n_names <= _MAX_SINGLE_TASK_NAMES:
        numbered = names.coalesce(1).withColumn(
            "row_no", F.row_number().over(Window.orderBy(spec.name_column))
        )
    else:
        numbered = add_row_numbers(names, [], [spec.name_column])
    return numbered.select(
        (F.col("row_no").cast("bigint") + last_id).alias(spec.id_column),
        spec.name_column,
    )
