"""Decode Avro CDC messages that are prefixed with a schema registry ID.

A topic can contain multiple schema versions. Each version in use gets its own decoder in a single projection, so
records are decoded in one pass, regardless of the number of versions, into a common output schema.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.cdc.envelope import (
    DELETE_OP,
    ChangeFeed,
    WireField,
    row_image_sql,
    value_presence_sql,
    to_envelopes,
    filter_topic_records,
    cast_row_image,
)
from lakeweir.functions.frames import (
    frame_body,
    frame_header,
    frame_schema_id,
    encode_header,
)
from lakeweir.operators.projection import evaluate_once
from lakeweir.sources.avro import (
    decode_avro,
    parse_schema,
    spark_type,
    get_non_null_branch,
)
from lakeweir.sources.registry import SchemaRegistry

log = logging.getLogger(__name__)

_DRIFT_TYPE = "array<struct<column_name: string, drift: string, value_lost: boolean>>"


@dataclass(frozen=True)
class _SchemaDecoder:
    """Expressions for one schema. ``datum`` decodes into the column ``name``, which ``typed`` and ``drift`` read."""

    name: str
    datum: Column
    typed: Column
    drift: Column | None = None


class AvroFormat:
    """A ``MessageFormat`` that looks up each message's schema in ``registry``.

    If ``compare_with`` lists the target table's columns, envelopes also get a ``drift`` column. It has an entry for
    each row field that is ``not_in_target``, flagging whether its value is lost, and each column ``not_in_source``.
    """

    def __init__(
        self, registry: SchemaRegistry, compare_with: Sequence[str] = ()
    ) -> None:
        self._registry = registry
        self._compare_with = compare_with
        self._branches: dict[tuple[ChangeFeed, str, int], _SchemaDecoder | None] = {}

    def key_columns(self, topics: Sequence[str]) -> dict[str, tuple[str, ...]]:
        """Return the field names of each topic's latest key schema."""
        topic_by_subject = {f"{topic}-key": topic for topic in topics}
        latest_schemas = self._registry.newest(topic_by_subject)
        return {
            topic_by_subject[subject]: tuple(_fields(_try_parse_schema(text)))
            for subject, text in latest_schemas.items()
        }

    def decode(
        self, records: DataFrame, feeds: Sequence[ChangeFeed]
    ) -> list[DataFrame]:
        """Return a DataFrame of envelopes for each feed. Topics with no records are not scanned again."""
        schemas = self._schemas_in_use(
            filter_topic_records(records, *[feed.topic for feed in feeds])
        )
        sources = {
            feed: records.where(F.lit((feed.topic, "value") in schemas))
            for feed in feeds
        }
        return [
            self._decode_topic(
                sources[feed],
                feed,
                schemas[feed.topic, "value"],
                schemas[feed.topic, "key"],
            )
            for feed in feeds
        ]

    def _schemas_in_use(
        self, records: DataFrame
    ) -> dict[tuple[str, str], dict[int, str]]:
        """Fetch the registered schemas referenced by each topic's keys and values.

        Invalid IDs are skipped. A null-header row marks a topic as non-empty, even if all its records are malformed.
        """
        headers = records.select(
            "topic",
            *[frame_header(f"msg_{part}").alias(part) for part in ("value", "key")],
        )
        unpivoted = headers.selectExpr(
            "topic",
            "stack(3, 'value', value, 'key', key, 'value', NULL) AS (part, header)",
        )
        schema_ids = evaluate_once(
            unpivoted.distinct(), schema_id=frame_schema_id("header")
        )
        joined = schema_ids.join(
            self._registry.schemas(schema_ids), "schema_id", "left"
        )
        resolved = joined.where("schema_json IS NOT NULL OR header IS NULL")
        schemas: dict[tuple[str, str], dict[int, str]] = defaultdict(dict)
        for topic, part, schema_id, schema_json in resolved.select(
            "topic", "part", "schema_id", "schema_json"
        ).collect():
            schemas[topic, part] |= (
                {} if schema_json is None else {schema_id: schema_json}
            )
        return schemas

    def _decode_topic(
        self,
        records: DataFrame,
        feed: ChangeFeed,
        value_schemas: dict[int, str],
        key_schemas: dict[int, str],
    ) -> DataFrame:
        value_decoders = self._branches_for(
            records.sparkSession, feed, "value", value_schemas
        )
        key_decoders = self._branches_for(
            records.sparkSession, feed, "key", key_schemas
        )
        decoded_columns = {
            decoder.name: decoder.datum for decoder in (*value_decoders, *key_decoders)
        }
        parsed = filter_topic_records(records, feed.topic).withColumns(
            {"schema_id": frame_schema_id("msg_value"), **decoded_columns}
        )
        if self._compare_with:
            drift_columns = [decoder.drift for decoder in value_decoders]
            parsed = parsed.withColumn(
                "drift", F.coalesce(*drift_columns, F.lit(None).cast(_DRIFT_TYPE))
            )

        null_row = F.lit(None).cast(feed.row_type)
        if value_decoders:
            value = F.coalesce(*[decoder.typed for decoder in value_decoders])
        else:
            value = F.when(
                F.lit(False),
                _build_envelope(dict.fromkeys(feed.images or ["row"], null_row)),
            )
        decode_error = (
            F.when(F.isnull("schema_id"), "bad_frame")
            .when(F.col("schema_id").isin(*value_schemas), "bad_body")
            .otherwise("unknown_schema")
        )
        return to_envelopes(
            parsed,
            feed,
            value,
            F.coalesce(*[decoder.typed for decoder in key_decoders], null_row),
            decode_error,
        )

    def _branches_for(
        self, spark: SparkSession, feed: ChangeFeed, part: str, schemas: dict[int, str]
    ) -> list[_SchemaDecoder]:
        """Return a decoder per valid schema. Registered schemas are immutable, so decoders are cached across batches."""
        for schema_id, schema_json in schemas.items():
            if (feed, part, schema_id) not in self._branches:
                schema = _try_parse_schema(schema_json)
                self._branches[feed, part, schema_id] = schema and self._branch(
                    spark, feed, part, schema_id, schema
                )
        return [
            decoder
            for schema_id in sorted(schemas)
            if (decoder := self._branches[feed, part, schema_id])
        ]

    def _branch(
        self,
        spark: SparkSession,
        feed: ChangeFeed,
        part: str,
        schema_id: int,
        schema: Any,
    ) -> _SchemaDecoder:
        name = f"_{part}_{schema_id}"
        message_column = f"msg_{part}"
        drift = None
        if part == "key":
            typed = cast_row_image(name, _select_fields(schema, feed.keys), feed)
        else:
            envelope_fields = _fields(schema)
            source_fields = list(_fields(envelope_fields.get("after")))
            extra_fields = [
                field
                for field in source_fields
                if self._compare_with and field not in self._compare_with
            ]
            before = _select_fields(
                envelope_fields.get("before"), feed.row_schema.names
            )
            after = _select_fields(
                envelope_fields.get("after"), [*feed.row_schema.names, *extra_fields]
            )
            typed = _to_typed_envelope(
                name, envelope_fields, {"before": before, "after": after}, feed
            )
            if self._compare_with:
                missing_columns = [
                    column
                    for column in self._compare_with
                    if column not in source_fields
                ]
                drift = _detect_drift(
                    name,
                    {field: after[field] for field in extra_fields},
                    missing_columns,
                )
        body = F.when(
            frame_header(message_column) == F.lit(encode_header(schema_id)),
            frame_body(message_column),
        )
        return _SchemaDecoder(name, decode_avro(spark, body, schema), typed, drift)


def _to_typed_envelope(
    path: str,
    envelope_fields: dict[str, Any],
    image_fields: dict[str, dict[str, WireField]],
    feed: ChangeFeed,
) -> Column:
    """Convert the Avro datum at ``path`` to the common envelope. Fields missing from ``envelope_fields`` are null."""

    def cast_image(image: str) -> Column:
        if image not in envelope_fields:
            return F.lit(None).cast(feed.row_type)
        return cast_row_image(f"{path}.{image}", image_fields[image], feed)

    op = f"{path}.op" if "op" in envelope_fields else "NULL"
    fields = image_fields["after"]
    if feed.images:
        row_images = {image: cast_image(image) for image in feed.images}
    elif (
        fields
        and fields == image_fields["before"]
        and _fields(envelope_fields["before"]) == _fields(envelope_fields["after"])
    ):
        # Connectors use the same schema for both images, so select the image first and cast only once.
        row_images = {
            "row": cast_row_image(
                row_image_sql(op, f"{path}.before", f"{path}.after"), fields, feed
            )
        }
    else:
        is_delete = F.expr(op).cast("string") == DELETE_OP
        row_images = {
            "row": F.when(is_delete, cast_image("before")).otherwise(
                cast_image("after")
            )
        }
    envelope = _build_envelope(
        row_images,
        op=op,
        event=f"{path}.ts_ms" if "ts_ms" in envelope_fields else "NULL",
        commit=(
            f"{path}.source.ts_ms"
            if "ts_ms" in _fields(envelope_fields.get("source"))
            else "NULL"
        ),
        sent=value_presence_sql(f"{path}.after", fields, feed),
    )
    return F.when(F.isnotnull(path), envelope)


def _build_envelope(
    row_images: dict[str, Column],
    op: str = "NULL",
    event: str = "NULL",
    commit: str = "NULL",
    sent: str = "NULL",
) -> Column:
    return F.struct(
        *[image.alias(name) for name, image in row_images.items()],
        F.expr(f"CAST({op} AS STRING) AS op"),
        F.expr(f"TRY_CAST({event} AS BIGINT) AS event_ms"),
        F.expr(f"TRY_CAST({commit} AS BIGINT) AS commit_ms"),
        F.expr(f"CAST({sent} AS ARRAY<BOOLEAN>) AS sent"),
    )


def _detect_drift(
    path: str, extra_fields: dict[str, WireField], missing_columns: Sequence[str]
) -> Column:
    entries = [
        (name, "not_in_target", F.isnotnull(f"{path}.after.{field.name}"))
        for name, field in extra_fields.items()
    ]
    entries += [(name, "not_in_source", F.lit(False)) for name in missing_columns]
    drift = F.array(
        *[
            F.struct(F.lit(name), F.lit(kind), value_lost)
            for name, kind, value_lost in entries
        ]
    )
    return F.when(F.isnotnull(path), drift.cast(_DRIFT_TYPE))


def _select_fields(schema: Any, field_names: Collection[str]) -> dict[str, WireField]:
    """Modify a record schema in place to decode only ``field_names``, and return those fields by original name.

    Fields are renamed by position, because Spark can't distinguish names that differ only in case.
    """
    selected: dict[str, WireField] = {}
    for index, field in enumerate(get_non_null_branch(schema or []).get("fields", ())):
        name = field["name"]
        field.update(
            name=f"field{index}", skip=name in selected or name not in field_names
        )
        if not field["skip"]:
            encoding = get_non_null_branch(field["type"]).get("connect.name")
            selected[name] = WireField(
                field["name"], spark_type(field["type"]), encoding
            )
    return selected


def _fields(schema: Any) -> dict[str, Any]:
    """Map field names to types for a record schema, which may be nullable. Return an empty dict for other types."""
    return {
        field["name"]: field["type"]
        for field in get_non_null_branch(schema or []).get("fields", ())
    }


def _try_parse_schema(schema_json: str) -> Any:
    try:
        return parse_schema(schema_json)
    except ValueError as error:
        log.warning("Messages that name this schema are rejected. %s", error)
        return None
