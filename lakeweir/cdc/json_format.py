"""Decode JSON CDC messages, either schemaless or wrapped as ``{"schema": ..., "payload": ...}``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    TimestampType,
)

from lakeweir.cdc.envelope import (
    ChangeFeed,
    WireField,
    row_image_sql,
    value_presence_sql,
    to_envelopes,
    filter_topic_records,
    cast_row_image,
)
from lakeweir.functions import wire
from lakeweir.functions.columns import quoted, sql_string_literal
from lakeweir.functions.json_text import (
    is_json_object,
    parse_object,
    parsed_cleanly,
    parsed_fields,
)
from lakeweir.operators.projection import evaluate_once


@dataclass(frozen=True)
class JsonFormat:
    """A ``MessageFormat`` for JSON. Messages may be schemaless, so the target schema determines how fields are parsed.

    ``time_encodings`` maps temporal columns to their encodings. By default, a date is days since the epoch
    and a timestamp is milliseconds in the source's local time. Set ``upper_case_fields`` if the source column
    names are the target's in upper case.
    """

    time_encodings: Mapping[str, str] = field(default_factory=dict)
    upper_case_fields: bool = False

    def key_columns(self, topics: Sequence[str]) -> dict[str, tuple[str, ...]]:
        """Return an empty dict, because JSON topics have no key schema."""
        return {}

    def decode(
        self, records: DataFrame, feeds: Sequence[ChangeFeed]
    ) -> list[DataFrame]:
        """Return the envelopes for each feed. A field of the wrong JSON type becomes null without affecting others."""
        return [
            self._decode_topic(filter_topic_records(records, feed.topic), feed)
            for feed in feeds
        ]

    def _decode_topic(self, records: DataFrame, feed: ChangeFeed) -> DataFrame:
        fields = {column.name: self._wire_field(column) for column in feed.row_schema}
        key_fields = {key: fields[key] for key in feed.keys}
        image_ddl = f"struct<{_as_string_fields(fields)}>"
        envelope_ddl = f"before: {image_ddl}, after: {image_ddl}, op: string, ts_ms: string, source: struct<ts_ms: string>"
        row_sql = row_image_sql("_message.op", "_message.before", "_message.after")
        row_images = {name: f"_message.{name}" for name in feed.images} or {
            "row": row_sql
        }

        documents = records.withColumns(
            {
                "_json": _parse("msg_value", envelope_ddl),
                "_key_json": _parse("msg_key", _as_string_fields(key_fields)),
            }
        )
        parsed = evaluate_once(
            documents,
            _message=_unwrap_payload("_json", "msg_value"),
            _sent_key=_unwrap_payload("_key_json", "msg_key"),
            schema_id=F.lit(None).cast("bigint"),
        ).withColumns(
            {
                **{
                    f"_{name}": _cast_to_wire_types(image, fields)
                    for name, image in row_images.items()
                },
                "_key": _cast_to_wire_types("_sent_key", key_fields),
            }
        )
        value = F.struct(
            *[
                cast_row_image(f"_{name}", fields, feed).alias(name)
                for name in row_images
            ],
            "_message.op",
            F.expr("TRY_CAST(_message.ts_ms AS BIGINT) AS event_ms"),
            F.expr("TRY_CAST(_message.source.ts_ms AS BIGINT) AS commit_ms"),
            F.expr(f"{value_presence_sql('_message.after', fields, feed)} AS sent"),
        )
        key = cast_row_image("_key", key_fields, feed)
        return to_envelopes(
            parsed, feed, F.when(F.isnotnull("_message"), value), key, F.lit("bad_body")
        )

    def _wire_field(self, column: StructField) -> WireField:
        name = column.name.upper() if self.upper_case_fields else column.name
        if isinstance(column.dataType, DateType):
            return WireField(name, IntegerType(), wire.DATE)
        if isinstance(column.dataType, TimestampType):
            encoding = self.time_encodings.get(column.name, wire.TIMESTAMP)
            return WireField(
                name,
                StringType() if encoding == wire.ZONED_TIMESTAMP else LongType(),
                encoding,
            )
        if isinstance(column.dataType, DecimalType):
            return WireField(name, BinaryType())
        return WireField(name, column.dataType)


def _as_string_fields(fields: Mapping[str, WireField]) -> str:
    """Return DDL that declares every field as a string.

    Any JSON value parses as a string without losing integer precision, and can then be cast independently.
    """
    return ", ".join(
        f"{quoted(wire_field.name)}: string" for wire_field in fields.values()
    )


def _cast_to_wire_types(image: str, fields: Mapping[str, WireField]) -> Column:
    def build_cast_sql(expr: str, data_type: DataType) -> str:
        if isinstance(data_type, BinaryType):
            return f"try_to_binary({expr}, 'base64')"
        # Some sources encode booleans as true/false, others as small integers.
        if isinstance(data_type, BooleanType):
            return f"coalesce(TRY_CAST({expr} AS BOOLEAN), TRY_CAST({expr} AS BIGINT) <> 0)"
        if isinstance(data_type, AtomicType):
            return f"TRY_CAST({expr} AS {data_type.simpleString()})"
        return f"from_json({expr}, {sql_string_literal(data_type.simpleString())})"

    field_types = {
        quoted(wire_field.name): wire_field.data_type for wire_field in fields.values()
    }
    casts_sql = ", ".join(
        f"{build_cast_sql(f'{image}.{name}', data_type)} AS {name}"
        for name, data_type in field_types.items()
    )
    return F.expr(f"IF({image} IS NULL, NULL, struct({casts_sql}))")


def _parse(message_column: str, fields_ddl: str) -> Column:
    """Parse a JSON message, allowing the ``NaN`` and ``Infinity`` strings that connectors use for non-finite doubles."""
    json_text = F.col(message_column).cast("string")
    return parse_object(
        json_text, f"{fields_ddl}, payload: struct<{fields_ddl}>", allow_nan=True
    )


def _unwrap_payload(parsed_column: str, message_column: str) -> Column:
    fields = parsed_fields(parsed_column)
    is_valid = parsed_cleanly(parsed_column) | is_json_object(
        F.col(message_column).cast("string"), allow_nan=True
    )
    return F.when(is_valid, F.coalesce(fields["payload"], fields.dropFields("payload")))
