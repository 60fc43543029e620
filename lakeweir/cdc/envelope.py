"""Format-independent representation of decoded CDC messages.

Decoding a topic produces one *envelope* per non-tombstone record. It contains the record's original columns plus:

- ``schema_id``: the schema registry ID of the value, if any;
- ``op``: ``c``, ``u``, ``d``, or ``r`` for a snapshot read;
- ``event_time`` (when the connector captured the change) and ``commit_time`` (when the source committed it);
- ``row``, cast to the target schema: the after image, or for a delete the before image, falling back to the
  message key if the before image is missing;
- ``before`` and ``after``: both images, cast to the target schema, only for feeds created by ``with_images``;
- ``unconverted``: the columns of an inserted or updated row that are null because the source value failed to cast;
- ``reject_reason``: why the record can't be applied. Envelopes without one are the valid *changes*.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from lakeweir.functions import wire
from lakeweir.functions.columns import quoted, sql_string_literal
from lakeweir.operators.projection import evaluate_once

DELETE_OP = "d"
ROW_IMAGES = ("before", "after")

_NUMERIC_TYPES = (NumericType, BooleanType, VariantType)
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class ChangeFeed:
    """A CDC topic with its table's key columns and schema. ``source_zone`` is the source database's time zone."""

    topic: str
    keys: tuple[str, ...]
    row_schema: StructType
    source_zone: str = "UTC"
    images: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.keys or not set(self.keys) <= set(self.row_schema.names):
            raise ValueError(
                f"{self.topic} needs a key among the columns {self.row_schema.names}, not {self.keys}"
            )

    def narrowed(self, *columns: str) -> ChangeFeed:
        """Return a copy pruned to the key columns and ``columns``, so that no other field is converted."""
        selected_fields = [
            column
            for column in self.row_schema
            if column.name in (*self.keys, *columns)
        ]
        return replace(self, row_schema=StructType(selected_fields))

    def with_images(self) -> ChangeFeed:
        """Return a copy that includes both before and after images, for audits. Merges need only one image."""
        return replace(self, images=ROW_IMAGES)

    @property
    def row_type(self) -> StructType:
        """The struct type of a row image, with every field nullable."""
        return StructType(
            [StructField(column.name, column.dataType) for column in self.row_schema]
        )

    @property
    def key_fields(self) -> list[str]:
        """The paths of the key columns within an envelope."""
        return [f"row.{quoted(key)}" for key in self.keys]


class MessageFormat(Protocol):
    """The serialization format of a connector's messages."""

    def key_columns(self, topics: Sequence[str]) -> dict[str, tuple[str, ...]]:
        """Return the key columns of each topic for which the format declares them."""

    def decode(
        self, records: DataFrame, feeds: Sequence[ChangeFeed]
    ) -> list[DataFrame]:
        """Return a DataFrame of envelopes for each feed. Records are not deduplicated."""


@dataclass(frozen=True)
class WireField:
    """The name, parsed data type and connector encoding of a field in a parsed row image."""

    name: str
    data_type: DataType
    encoding: str | None = None


def row_image_sql(op: str, before: str, after: str) -> str:
    """Return SQL that selects ``before`` for deletes and ``after`` otherwise. All arguments are SQL expressions."""
    return f"IF(CAST({op} AS STRING) = '{DELETE_OP}', {before}, {after})"


def cast_row_image(
    image: str, fields: Mapping[str, WireField], feed: ChangeFeed
) -> Column:
    """Cast the SQL struct expression ``image`` to the feed's row type. ``fields`` maps column names to its fields.

    Unmapped fields are dropped. A column is null if it has no source field or the cast fails.
    """
    null_value = F.lit(None)
    values = [
        (
            _convert_field(
                image, fields[column.name], column.dataType, feed.source_zone
            )
            if column.name in fields
            else null_value
        )
        for column in feed.row_schema
    ]
    return F.when(
        F.expr(f"{image} IS NOT NULL"), F.struct(*values).try_cast(feed.row_type)
    )


def value_presence_sql(
    image: str, fields: Mapping[str, WireField], feed: ChangeFeed
) -> str:
    """Return SQL for a boolean array indicating which of the feed's columns are non-null in ``image``."""
    names = feed.row_schema.names
    not_null_checks = [
        f"isnotnull({image}.{quoted(fields[name].name)})" if name in fields else "false"
        for name in names
    ]
    return f"array({', '.join(not_null_checks)})"


def to_envelopes(
    parsed: DataFrame,
    feed: ChangeFeed,
    value: Column,
    key: Column,
    decode_error: Column,
) -> DataFrame:
    """Build envelopes from parsed records of any message format.

    ``value`` is a struct of ``op, event_ms, commit_ms, sent`` and the feed's images, or, if the feed requests none,
    the image selected by ``op`` as ``row``. When ``value`` is null, ``decode_error`` is the reject reason. ``key`` is
    the message key as a row image. ``parsed`` must have a ``schema_id`` column.
    """
    row_sql = (
        row_image_sql("_value.op", "_value.before", "_value.after")
        if feed.images
        else "_value.row"
    )
    row = F.coalesce(F.expr(row_sql), F.when(F.col("_value.op") == DELETE_OP, key))
    decoded = evaluate_once(
        parsed.withColumn("_value", value), _value=F.col("_value"), row=row
    )
    missing_op_or_key = " OR ".join(
        f"{field} IS NULL" for field in ["_value.op", *feed.key_fields]
    )
    failed_casts_sql = ", ".join(
        f"IF(row.{quoted(name)} IS NULL AND _value.sent[{index}] AND _value.op <> '{DELETE_OP}', {sql_string_literal(name)}, NULL)"
        for index, name in enumerate(feed.row_schema.names)
    )
    return decoded.select(
        *[name for name in parsed.columns if not name.startswith("_")],
        "_value.op",
        wire.epoch_to_timestamp("_value.event_ms", "millis").alias("event_time"),
        wire.epoch_to_timestamp("_value.commit_ms", "millis").alias("commit_time"),
        *[f"_value.{image}" for image in feed.images],
        "row",
        F.expr(f"array_except(array({failed_casts_sql}), array(NULL)) AS unconverted"),
        F.when(F.isnull("_value"), decode_error)
        .when(F.expr(missing_op_or_key), "no_row")
        .alias("reject_reason"),
    )


def filter_topic_records(records: DataFrame, *topics: str) -> DataFrame:
    """Filter records by exact topic name and drop tombstones, which exist only for log compaction."""
    return records.where(F.col("topic").isin(*topics) & F.isnotnull("msg_value"))


def only_changes(envelopes: DataFrame) -> DataFrame:
    """Return the envelopes that have no ``reject_reason``."""
    return envelopes.where("reject_reason IS NULL")


def _convert_field(
    image: str, field: WireField, target_type: DataType, source_zone: str
) -> Column:
    value, source_type = F.expr(f"{image}.{quoted(field.name)}"), field.data_type
    if field.encoding in wire.TEMPORAL_ENCODINGS:
        value, source_type = (
            wire.decode_temporal(value, field.encoding, source_zone),
            TimestampType(),
        )
    elif isinstance(source_type, BinaryType) and isinstance(target_type, DecimalType):
        return wire.unscaled_bytes_to_decimal(value, target_type)
    is_compatible = source_type == target_type or any(
        isinstance(source_type, types) and isinstance(target_type, types)
        for types in (_NUMERIC_TYPES, _TEMPORAL_TYPES)
    )
    # Strings cast to any primitive type, so casting via string keeps an incompatible field from invalidating the plan.
    return value if is_compatible else value.cast("string")
