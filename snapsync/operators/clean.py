"""Clean raw rows and align them with the declared schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from snapsync.functions.cells import blank_to_null, has_value, marker_to_null
from snapsync.spec import TableSpec


def normalize_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace values that exactly match the null marker with null. Empty strings are preserved."""
    return df.withColumns({name: marker_to_null(name) for name in columns})


def normalize_blanks(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace both null markers and empty strings with null."""
    return df.withColumns({name: blank_to_null(name) for name in columns})


def drop_blank_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given text columns is null, empty or the null marker."""
    for name in columns:
        df = df.filter(has_value(name))
    return df


def drop_incomplete_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop rows where any key column is null, empty or the null marker."""
    return drop_blank_rows(
        df.dropna(subset=list(spec.key)),
        *(name for name in spec.key if name in spec.text_columns),
    )


def clean_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop rows with incomplete keys and normalize all missing values to null."""
    return normalize_blanks(
        drop_incomplete_keys(df, spec),
        [name for name in spec.payload if name in spec.text_columns],
    )


def align_columns(
    df: DataFrame, spec: TableSpec, keep: Iterable[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then the declared columns in order, cast to their declared types.

    Missing payload columns are filled with null. A missing key column raises `ValueError`.
    """
    input_columns = {name.lower() for name in df.columns}
    if missing_keys := [name for name in spec.key if name not in input_columns]:
        raise ValueError(
            f"the input for {spec.name} lacks the key columns {missing_keys}"
        )
    cast_exprs = (
        f"CAST({f'`{field.name}`' if field.name in input_columns else 'NULL'} AS {field.data_type}) AS `{field.name}`"
        for field in spec.fields
    )
    return df.selectExpr(*keep, *cast_exprs)
