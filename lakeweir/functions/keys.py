"""Single-column surrogate keys derived from composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeweir.functions.columns import ColumnOrName, as_column


def row_key(*key_values: ColumnOrName) -> Column:
    """Return the hex MD5 of the key values joined by ``|``.

    This gives consumers a single-column join key. Pipes inside values aren't escaped, so distinct keys can
    collide; merges therefore always match on the original key columns. Timestamps are formatted in UTC.
    """
    return F.md5(
        F.concat_ws("|", *[_as_text(as_column(value)) for value in key_values])
    )


def _as_text(value: Column) -> Column:
    """Convert a value to a string, formatting timestamps in UTC.

    A cast would use the session time zone. ``to_json`` accepts an explicit time zone and any input type,
    and the optimizer prunes the unused branch.
    """
    utc_json = F.to_json(
        F.array(value),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    timestamp = F.regexp_replace(utc_json, r'^\["|\.?0{0,6}"]$', "")
    return F.when(
        F.typeof(value) == "timestamp", F.when(value.isNotNull(), timestamp)
    ).otherwise(value.cast("string"))
