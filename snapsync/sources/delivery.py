"""Source-independent representation of a feed delivery, used as the input to a sync."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.functions.cells import concat_cells
from snapsync.operators.clean import align_columns, normalize_nulls
from snapsync.spec import TableSpec

LINE_ORDER = ("folder", "line_no")


@dataclass(frozen=True)
class Delivery:
    """The snapshots delivered for one date, keyed by table name.

    A snapshot has one row per line: the declared columns, with null markers converted to null; `folder` and `line_no`,
    which define the line order; `line_text`; and `skip_reason`, which is null unless the line could not be parsed.
    """

    snapshot_date: date
    snapshots: Mapping[str, DataFrame]


def on_date(snapshot_date: date | None) -> Column:
    """Return a predicate matching one snapshot date. None (the date of an empty table) matches no rows."""
    return F.col("snapshot_date") == F.lit(snapshot_date)


def split_by_date(
    snapshots: Mapping[str, DataFrame], dates: Mapping[str, Collection[date]]
) -> list[Delivery]:
    """Split multi-date DataFrames into deliveries in date order, each with the tables delivered on its date."""
    return [
        Delivery(
            day,
            {
                name: df.filter(on_date(day))
                for name, df in snapshots.items()
                if day in dates[name]
            },
        )
        for day in sorted(set().union(*dates.values()))
    ]


def as_snapshot(
    df: DataFrame, spec: TableSpec, line_no_col: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert parsed rows to the snapshot schema, taking the line order from the integer column `line_no_col`."""
    aligned_df = align_columns(
        df,
        spec,
        keep=[*extra_cols, f"bigint(`{line_no_col}`) AS line_no", "'' AS folder"],
    )
    line_text = concat_cells(F.expr(f"string(`{name}`)") for name in spec.columns)
    lines_df = aligned_df.withColumns(
        {"line_text": line_text, "skip_reason": F.expr("string(NULL)")}
    )
    return normalize_nulls(lines_df, spec.text_columns)
