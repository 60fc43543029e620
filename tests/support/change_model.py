"""Pure-Python reference implementation that decodes and replays the store's CDC log one record at a time."""

from __future__ import annotations

import base64
import hashlib
import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cache
from typing import Any
from zoneinfo import ZoneInfo

from tests.support import avro_codec
from tests.support.frames import load

SINGLE = "local.store.tb_lower"
COMPOSITE = "local.store.TB_COMPOSITE_KEY"
UPPER = "json.store.TB_UPPER"
KEYS = {
    SINGLE: ("id",),
    COMPOSITE: ("id", "date1", "integer1", "char36"),
    UPPER: ("id", "char36"),
}
SNAPSHOTS = {SINGLE: "src_single", COMPOSITE: "src_composite"}
COLUMNS = (
    "id char36 varchar36 integer1 integer2 unsigned_int float1 double1 decimal1 boolean1 blob1 text1 "
    "date1 time1 datetime1 create_datetime update_timestamp"
).split()
LOADED_AT = datetime(2025, 12, 29, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

Row = dict[str, Any]

_JSON_ENCODINGS = dict(
    zip(
        COLUMNS[-5:],
        ("Date", "MicroTime", "Timestamp", "MicroTimestamp", "ZonedTimestamp"),
        strict=True,
    ),
    decimal1="Decimal",
)


@dataclass
class Message:
    record: Row
    reason: str | None = None
    schema_id: int | None = None
    op: str | None = None
    event_time: datetime | None = None
    commit_time: datetime | None = None
    before: Row | None = None
    after: Row | None = None
    row: Row | None = None
    sent_after: Row = field(default_factory=dict)

    @property
    def key(self) -> tuple:
        return tuple(self.row[name] for name in KEYS[self.record["topic"]])

    def flat(self) -> Row:
        return self.record | vars(self) | (self.row or {})


@cache
def messages(data_dir: str, topic: str) -> list[Message]:
    """Return a topic's decoded messages, deduplicated and in offset order, excluding tombstones."""
    schemas = {
        row["schema_id"]: json.loads(row["schema_json"])
        for row in load(data_dir, "schema_registry")
    }
    records = {
        (r["offset_no"], r["partition_no"]): r
        for r in load(data_dir, "change_records")
        if r["topic"] == topic
    }
    return [
        _decode(record, schemas)
        for _, record in sorted(records.items())
        if record["msg_value"] is not None
    ]


def changes(data_dir: str, *topics: str) -> list[Message]:
    return [
        message
        for topic in topics
        for message in messages(data_dir, topic)
        if message.reason is None
    ]


def group_by_key(change_log: Iterable[Message]) -> dict[tuple, list[Message]]:
    changes_by_key = defaultdict(list)
    for change in change_log:
        changes_by_key[change.key].append(change)
    return changes_by_key


def replay_changes(
    snapshot: Iterable[Row], change_log: Iterable[Message], key_columns: Sequence[str]
) -> list[Row]:
    """Apply each change to the snapshot in order and return the resulting bronze rows."""
    table = {
        tuple(row[name] for name in key_columns): row | {"applied_at": LOADED_AT}
        for row in snapshot
    }
    for change in change_log:
        table.pop(change.key, None)
        if change.op != "d":
            table[change.key] = change.row | {"applied_at": change.event_time}
    return [
        row | {"row_key": hashlib.md5("|".join(map(str, key)).encode()).hexdigest()}
        for key, row in table.items()
    ]


def build_expected_table(data_dir: str, topic: str) -> list[Row]:
    snapshot = load(data_dir, SNAPSHOTS[topic]) if topic in SNAPSHOTS else []
    return replay_changes(snapshot, changes(data_dir, topic), KEYS[topic])


def _decode(record: Row, schemas: dict[int, Any]) -> Message:
    deserialize = _read_json if record["topic"] == UPPER else _read_avro
    schema_id, reject_reason, envelope, encodings = deserialize(
        record["msg_value"], schemas
    )
    message = Message(record, reject_reason, schema_id)
    if reject_reason:
        return message
    message.op, message.sent_after = envelope.get("op"), envelope.get("after") or {}
    message.event_time = _millis_to_datetime(envelope.get("ts_ms"))
    message.commit_time = _millis_to_datetime(
        (envelope.get("source") or {}).get("ts_ms")
    )
    message.before, message.after = (
        _convert_row_types(envelope.get(image), encodings)
        for image in ("before", "after")
    )
    message.row = message.before if message.op == "d" else message.after
    if message.op == "d" and message.before is None and record["msg_key"] is not None:
        message.row = _convert_row_types(*deserialize(record["msg_key"], schemas)[2:])
    if message.op is None or message.row is None or None in message.key:
        message.reason = "no_row"
    return message


def _read_avro(
    data: bytes, schemas: dict[int, Any]
) -> tuple[int | None, str | None, Any, dict[str, str]]:
    if len(data) < 5 or data[0] != 0:
        return None, "bad_frame", None, {}
    schema_id = int.from_bytes(data[1:5], "big")
    if schema_id not in schemas:
        return schema_id, "unknown_schema", None, {}
    try:
        return (
            schema_id,
            None,
            avro_codec.decode(schemas[schema_id], data[5:]),
            _extract_field_encodings(schemas[schema_id]),
        )
    except ValueError:
        return schema_id, "bad_body", None, {}


def _extract_field_encodings(record_schema: Any) -> dict[str, str]:
    encodings = {}
    for avro_field in record_schema["fields"]:
        for branch in (
            avro_field["type"]
            if isinstance(avro_field["type"], list)
            else [avro_field["type"]]
        ):
            if isinstance(branch, dict):
                field_encoding = {
                    avro_field["name"]: branch.get("connect.name", "").rpartition(".")[
                        2
                    ]
                }
                encodings |= (
                    _extract_field_encodings(branch)
                    if branch["type"] == "record"
                    else field_encoding
                )
    return encodings


def _read_json(
    data: bytes, schemas: dict[int, Any]
) -> tuple[None, str | None, Any, dict[str, str]]:
    def normalize_fields(raw_fields: Row) -> Row:
        normalized = {
            name.lower() if name.isupper() else name: value
            for name, value in raw_fields.items()
        }
        return normalized | {
            name: base64.b64decode(normalized[name])
            for name in ("blob1", "decimal1")
            if normalized.get(name) is not None
        }

    try:
        document = json.loads(data, object_hook=normalize_fields)
        return None, None, document.get("payload") or document, _JSON_ENCODINGS
    except (ValueError, AttributeError):
        return None, "bad_body", None, {}


def _convert_row_types(image: Row | None, encodings: dict[str, str]) -> Row | None:
    return (
        None
        if image is None
        else {
            name: _convert_value(name, image.get(name), encodings.get(name))
            for name in COLUMNS
        }
    )


def _convert_value(column_name: str, value: Any, encoding: str | None) -> Any:
    if value is None:
        return None
    match encoding:
        case "Date":
            return EPOCH.date() + timedelta(days=value)
        case "MicroTime":
            return EPOCH + timedelta(microseconds=value)
        case "Timestamp" | "MicroTimestamp":
            wall_clock = EPOCH + timedelta(
                microseconds=value * (1000 if encoding == "Timestamp" else 1)
            )
            return wall_clock.replace(tzinfo=ZoneInfo("Asia/Seoul")).astimezone(UTC)
        case "ZonedTimestamp":
            return datetime.fromisoformat(value)
        case "Decimal":
            return Decimal(int.from_bytes(value, "big", signed=True)).scaleb(-8)
    return bool(value) if column_name == "boolean1" else value


def _millis_to_datetime(millis: int | None) -> datetime | None:
    return None if millis is None else EPOCH + timedelta(milliseconds=millis)
