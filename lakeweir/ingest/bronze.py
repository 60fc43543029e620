"""The bronze table schema, shared by the snapshot and CDC jobs.

A bronze table has the source columns followed by the audit columns. The ordered key columns are stored in a
table property so that both jobs compute the same row key.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir.functions.columns import quoted
from lakeweir.functions.keys import row_key
from lakeweir.sources.table import Table

KEY_PROPERTY = "lakeweir.key-columns"
# Iceberg table properties: format v2 for row-level deletes; retain 5 metadata versions and 24 hours of snapshots.
FORMAT_PROPERTIES = {"format-version": "2"}
HISTORY_PROPERTIES = {
    "write.metadata.delete-after-commit.enabled": "true",
    "write.metadata.previous-versions-max": "5",
    "history.expire.max-snapshot-age-ms": "86400000",
}


@dataclass(frozen=True)
class AuditColumns:
    """Audit column names: the load or last update timestamp and, for keyed tables, the key hash."""

    applied_at: str = "applied_at"
    row_key: str = "row_key"

    def __contains__(self, name: str) -> bool:
        return name.lower() in (self.applied_at.lower(), self.row_key.lower())


AUDIT = AuditColumns()


def with_audit_columns(
    df: DataFrame, keys: Sequence[str], applied_at: Column, audit: AuditColumns = AUDIT
) -> DataFrame:
    """Add the ``applied_at`` timestamp and, if there are key columns, the row key."""
    missing_keys = [key for key in keys if key not in df.columns]
    if missing_keys:
        raise ValueError(f"The rows lack the key columns {missing_keys}")
    conflicting_columns = [name for name in df.columns if name in audit]
    if conflicting_columns:
        raise ValueError(
            f"The source's own columns {conflicting_columns} would be overwritten by the audit columns"
        )
    timestamped_df = df.withColumn(audit.applied_at, applied_at)
    return (
        timestamped_df.withColumn(audit.row_key, row_key(*map(quoted, keys)))
        if keys
        else timestamped_df
    )


def write_snapshot(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    loaded_at: datetime,
    audit: AuditColumns = AUDIT,
) -> None:
    """Overwrite a bronze table with ``df`` in one commit. Keyed tables change often, so their retention is short."""
    keyed_properties = (
        {**HISTORY_PROPERTIES, KEY_PROPERTY: json.dumps(list(keys))} if keys else {}
    )
    table.replace(
        with_audit_columns(df, keys, F.lit(loaded_at), audit),
        FORMAT_PROPERTIES | keyed_properties,
    )


def get_key_columns(table: Table) -> tuple[str, ...]:
    """Return the ordered key columns recorded by the snapshot load, or an empty tuple if there are none."""
    return tuple(json.loads(table.properties().get(KEY_PROPERTY, "[]")))


def get_source_schema(table: Table, audit: AuditColumns = AUDIT) -> StructType:
    """Return the table schema without the audit columns."""
    return StructType([field for field in table.schema() if field.name not in audit])
