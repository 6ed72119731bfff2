"""Declarative definitions of tables and their constraints.

Parquet does not enforce constraints, so they are declared here as plain data. Validation, integrity
checks and catalog tables are all derived from the same definition and cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import DataType, StructField, StructType


class Default(Enum):
    """The default for a column when a load provides no value."""

    FALSE = auto()
    LOAD_TIME = auto()


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``check`` is a SQL predicate over the row; only false is a violation, so null passes.
    ``max_length`` counts code points. ``parent`` is the table that a foreign key references.
    """

    name: str
    type: DataType
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    check: str | None = None
    parent: Table | None = None
    default: Default | None = None


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table definition. ``grows`` is false for lookup tables that don't scale with data volume.

    In place of indexes, the table is partitioned by ``partitioned_by`` and its files are
    range-clustered by ``sorted_by``.
    """

    name: str
    description: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    layer: str | None = None
    grows: bool = True
    partitioned_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return f"Table({self.name})"

    def field(self, name: str) -> Field:
        """Return the field called ``name``."""
        return {field.name: field for field in self.fields}[name]

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The Spark schema. Every column is nullable, so validation can detect missing values."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def unique_columns(self) -> list[str]:
        """The columns with a unique constraint, each a single-column alternate key."""
        return [field.name for field in self.fields if field.unique]

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that reference another table's primary key."""
        return [field for field in self.fields if field.parent]
