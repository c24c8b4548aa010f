"""Table specifications: schema, constraints and storage layout."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull

from playmart.functions.columns import all_of


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns, constraints and layout.

    Attributes:
        columns: Column names and their SQL types, in order.
        required: NOT NULL columns, enforced on every write.
        primary_key: Informational, not enforced; `playmart.quality.keys` reports violations.
        foreign_keys: Maps each column to the referenced table, whose key has the same name. Informational, not enforced.
        identity: A column filled with generated unique IDs when it is missing or null in the written rows.
        sort_by: The column each write is sorted by, enabling data skipping for range queries.
        partition_by: A low-cardinality SQL expression whose values are all valid directory names. Each
            partition can be read or replaced independently. Mutually exclusive with `sort_by`.
        origin: Additional lineage columns recording each row's source, null when unknown. They are hidden
            from table reads but available through a `Snapshot`.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    foreign_keys: dict[str, str] = field(default_factory=dict)
    identity: str | None = None
    sort_by: str | None = None
    partition_by: str | None = None
    origin: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        referenced_columns = {
            *self.required,
            *self.primary_key,
            *self.foreign_keys,
            self.identity,
            self.sort_by,
        } - {None}
        if unknown_columns := sorted(referenced_columns - set(self.columns)):
            raise ValueError(f"{self.name} has no column {', '.join(unknown_columns)}")
        if self.sort_by and self.partition_by:
            raise ValueError(f"{self.name} can be sorted or partitioned, but not both")

    @classmethod
    def from_dict(cls, spec_dict: dict[str, Any]) -> TableSpec:
        """Deserialize a spec from its parsed JSON representation."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in spec_dict.items()
            }
        )

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def stored_ddl(self) -> str:
        """The DDL schema of the data files, including the `origin` columns."""
        return ", ".join(
            f"{name} {data_type}"
            for name, data_type in (self.columns | self.origin).items()
        )

    @property
    def file_format(self) -> str:
        """Parquet, or ORC when sorted by a `timestamp_ntz` column, since Spark only pushes those filters down to ORC."""
        return "orc" if self.columns.get(self.sort_by) == "timestamp_ntz" else "parquet"

    @property
    def text_columns(self) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type == "string"
        ]

    def is_complete(self) -> Column:
        """Return a predicate that is true when all required columns are non-null."""
        return all_of(map(isnotnull, self.required))
