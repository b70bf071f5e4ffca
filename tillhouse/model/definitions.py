"""Dataclasses for table, foreign key and schema definitions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace


def column_list(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string for `DataFrameReader.schema`."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class Table:
    """A table's columns (name to Spark SQL type, in stored order) and its constraints.

    If it is `escaped`, its delimited files use backslash escapes and can hold any text.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    escaped: bool = False

    @property
    def required(self) -> frozenset[str]:
        """The non-nullable columns, including the primary key."""
        return frozenset(self.primary_key + self.not_null)

    @property
    def date_key(self) -> str | None:
        """The first surrogate key if it is a date key, as in a fact table; otherwise None."""
        first_key = next((name for name in self.columns if name.endswith("_sk")), "")
        return first_key if first_key.endswith("_date_sk") else None


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in a parent table's key."""

    table: str
    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class Schema:
    """A set of tables and the foreign keys between them."""

    tables: tuple[Table, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(table.name for table in self.tables)

    def __getitem__(self, name: str) -> Table:
        for table in self.tables:
            if table.name == name:
                return table
        raise KeyError(
            f"unknown table {name!r}; the schema has {', '.join(self.names)}"
        )

    def select(self, names: Iterable[str] | None, escaped: bool = False) -> list[Table]:
        """Return the named tables, or all for None; `escaped` marks their files as escaped."""
        selected_tables = (
            self.tables if names is None else [self[name] for name in names]
        )
        return [
            replace(table, escaped=True) if escaped else table
            for table in selected_tables
        ]
