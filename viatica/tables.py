"""Table definitions: schemas and constraints shared by readers, writers and validation checks."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``type`` is a Spark SQL type, and ``parent`` makes the column a foreign key."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False
    unique: bool = False
    parent: Table | None = None


@dataclass(frozen=True)
class Table:
    """A named table schema. ``key`` names the primary key, if there is one."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def extended(self, **column_types: str) -> Table:
        """Return a copy with additional columns. The table's files can be read with either schema."""
        return Table(self.name, (*self.fields, *fields(**column_types)), self.key)


def fields(**column_types: str) -> tuple[Field, ...]:
    """Create unconstrained fields in the given order."""
    return tuple(Field(name, type_name) for name, type_name in column_types.items())


def fields_of_type(type_name: str, *names: str) -> tuple[Field, ...]:
    """Create unconstrained fields with the same data type."""
    return tuple(Field(name, type_name) for name in names)
