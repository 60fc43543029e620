"""Parse source table names and derive their bronze table and topic names."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from lakeweir.functions.names import BRONZE_SUFFIX, LIST_PADDING


@dataclass(frozen=True)
class SourceTable:
    """A table named ``database.table`` or, on SQL Server, ``database.owner.table``."""

    name: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^./]+(\.[^./]+){1,2}", self.name):
            raise ValueError(
                f"A source table is named database.table or database.owner.table, unlike {self.name!r}"
            )

    @property
    def parts(self) -> list[str]:
        """The dot-separated components of the qualified name."""
        return self.name.split(".")

    @property
    def database(self) -> str:
        """The database name."""
        return self.parts[0]

    @property
    def table(self) -> str:
        """The unqualified table name."""
        return self.parts[-1]

    @property
    def bronze_name(self) -> str:
        """The bronze table name, as ``<namespace>.<table>``."""
        return f"{self.database}{BRONZE_SUFFIX}.{self.table}".lower()

    def topic(self, prefix: str) -> str:
        """Return the table's CDC topic name, preserving the case of the source name."""
        return f"{prefix}.{self.name}"


def parse_table_list(table_list: str) -> tuple[SourceTable, ...]:
    """Parse a comma-separated table list, ignoring padding, empty entries and duplicates.

    Raises ``ValueError`` for an empty list, malformed names, or bronze name collisions that would overwrite data.
    """
    entries = dict.fromkeys(
        entry.strip(LIST_PADDING) for entry in table_list.split(",")
    )
    tables = tuple(SourceTable(entry) for entry in entries if entry)
    if not tables:
        raise ValueError("The table list is empty")
    collisions = [
        name
        for name, count in Counter(table.bronze_name for table in tables).items()
        if count > 1
    ]
    if collisions:
        raise ValueError(
            f"Several listed tables have the same bronze name: {collisions}"
        )
    return tables
