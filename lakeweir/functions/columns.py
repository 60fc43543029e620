"""Helpers for column names and literals."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested dicts and lists of any size to a single literal of the given Spark type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_lookup(
    mapping: Mapping[str, object], key: ColumnOrName, value_type: str = "string"
) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    return F.try_element_at(
        typed_literal(dict(mapping), f"map<string, {value_type}>"), key
    )


def quoted(name: str) -> str:
    """Backtick-quote an identifier so dots and spaces in source names aren't parsed as SQL syntax."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
