"""Column expressions that parse table lists and derive bronze table names from job run records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeweir.functions.columns import ColumnOrName

BRONZE_SUFFIX = "_bronze"
DATASET_SCHEME = "iceberg://"
LIST_PADDING = " \t\r\n"


def split_table_list(table_list: ColumnOrName) -> Column:
    """Split a comma-separated table list into trimmed, non-empty entries."""
    trimmed = F.transform(
        F.split(table_list, ","), lambda entry: F.btrim(entry, F.lit(LIST_PADDING))
    )
    return F.array_remove(trimmed, "")


def has_name_parts(entry: ColumnOrName, min_parts: int, max_parts: int) -> Column:
    """Check whether ``entry`` consists of ``min_parts`` to ``max_parts`` non-empty, dot-separated parts."""
    return F.regexp_like(
        entry, F.lit(rf"\A[^.]+(?:\.[^.]+){{{min_parts - 1},{max_parts - 1}}}\z")
    )


def bronze_name(
    database: ColumnOrName, table: ColumnOrName, separator: str = "."
) -> Column:
    """Return ``<database>_bronze.<table>`` in lower case."""
    return F.concat(F.lower(database), F.lit(BRONZE_SUFFIX + separator), F.lower(table))


def entry_bronze_name(entry: ColumnOrName, separator: str = ".") -> Column:
    """Return the bronze table name for ``database.table`` or ``database.schema.table``."""
    return bronze_name(
        F.substring_index(entry, ".", 1), F.substring_index(entry, ".", -1), separator
    )
