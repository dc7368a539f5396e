"""Feed specifications: keyed tables, and the list columns that are normalized into dimensions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

ROW_HASH = "row_hash"
CELLS_HASH = "cells_hash"
MATCH_KEY = "match_key"

# Metadata columns that a sync adds to the declared columns.
_RESERVED_COLUMNS = frozenset(
    (ROW_HASH, CELLS_HASH, MATCH_KEY, "change_class", "written_on", "skip_reason")
    + ("snapshot_date", "folder", "file_name", "line_no", "line_text")
)
_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def _validate_identifiers(*names: str) -> None:
    """Require plain identifiers, because these names are used in paths and SQL statements."""
    for name in names:
        if not _IDENTIFIER.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain identifier")


@dataclass(frozen=True)
class Field:
    """A column definition: its name in file headers, maximum length in code points, and data type."""

    header: str
    width: int | None = None
    data_type: str = "string"

    @property
    def name(self) -> str:
        return self.header.lower()

    @property
    def is_text(self) -> bool:
        return self.data_type == "string"


@dataclass(frozen=True)
class TableSpec:
    """The schema and key of a table.

    The order of `fields` affects the row hash. `lookups` are the clustering columns of the stored table. With
    `folded_key`, key matching is case- and accent-insensitive. `file` is the name of the table's dump files; it
    defaults to the table name with underscores replaced by dots and `.tsv.gz` appended.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    lookups: tuple[str, ...] = ()
    folded_key: bool = False
    file: str | None = None

    def __post_init__(self) -> None:
        _validate_identifiers(self.name, *self.columns)
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"{self.name} declares a column twice")
        if reserved := _RESERVED_COLUMNS.intersection(self.columns):
            raise ValueError(f"{self.name} may not declare {sorted(reserved)}")
        if not self.key:
            raise ValueError(f"{self.name} needs a key")
        if undeclared := {*self.key, *self.lookups} - set(self.columns):
            raise ValueError(f"{self.name} does not declare {sorted(undeclared)}")

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields if field.is_text)

    @property
    def payload(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name not in self.key)

    @property
    def identity(self) -> tuple[str, ...]:
        """The merge key: the stored columns used to match incoming rows to existing rows."""
        return (MATCH_KEY,) if self.folded_key else self.key

    @property
    def file_name(self) -> str:
        return self.file or self.name.replace("_", ".") + ".tsv.gz"

    def ddl(self, columns: tuple[str, ...] | None = None) -> str:
        """Return the Spark DDL schema string for the given columns (all columns by default)."""
        types = {field.name: field.data_type for field in self.fields}
        return ", ".join(f"`{name}` {types[name]}" for name in columns or self.columns)

    def without(self, *columns: str) -> TableSpec:
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.name not in columns),
        )


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension of unique names with stable integer surrogate keys. `folded` ignores case and accents in names."""

    name: str
    id_column: str
    name_column: str
    width: int | None = None
    folded: bool = False

    def __post_init__(self) -> None:
        _validate_identifiers(self.name, self.id_column, self.name_column)


@dataclass(frozen=True)
class ListSpec:
    """A comma-separated column whose first `max_tokens` values (all, if None) populate a dimension and bridge table."""

    table: TableSpec
    column: str
    dimension: DimensionSpec
    bridge: str
    max_tokens: int | None = None

    def __post_init__(self) -> None:
        _validate_identifiers(self.bridge)
        if self.column not in self.table.payload:
            raise ValueError(
                f"{self.column} is not a payload column of {self.table.name}"
            )


@dataclass(frozen=True)
class FeedSpec:
    """The tables that one publisher delivers together, and the list columns to normalize after loading them."""

    tables: tuple[TableSpec, ...]
    lists: tuple[ListSpec, ...] = ()

    def __post_init__(self) -> None:
        if len(set(self.table_names)) < len(self.table_names):
            raise ValueError(
                "the tables, dimensions and bridges of a feed need different names"
            )
        if any(spec.table not in self.tables for spec in self.lists):
            raise ValueError("a list belongs to a table outside the feed")

    @property
    def table_names(self) -> tuple[str, ...]:
        """The names of all tables that a sync maintains, including dimension and bridge tables."""
        derived_names = (
            name for spec in self.lists for name in (spec.dimension.name, spec.bridge)
        )
        return (*(table.name for table in self.tables), *derived_names)

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> FeedSpec:
        """Build a feed spec from parsed JSON whose keys match the attributes of the spec classes."""
        tables = {
            table["name"]: TableSpec(
                name=table["name"],
                fields=tuple(Field(**field) for field in table["fields"]),
                key=tuple(table["key"]),
                lookups=tuple(table.get("lookups", ())),
                folded_key=table.get("folded_key", False),
                file=table.get("file"),
            )
            for table in config["tables"]
        }
        lists = tuple(
            ListSpec(
                **{
                    **entry,
                    "table": tables[entry["table"]],
                    "dimension": DimensionSpec(**entry["dimension"]),
                }
            )
            for entry in config.get("lists", ())
        )
        return cls(tuple(tables.values()), lists)
