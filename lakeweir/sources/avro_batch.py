"""Vectorized replacement for ``from_avro`` that decodes an Arrow batch of Avro data one field at a time.

All messages in a batch share a schema, so each field is decoded for the whole batch with a few array
operations on a vector of read offsets. No Python code runs per message.
"""

from __future__ import annotations

from typing import Any

import numpy as np
import pyarrow as pa

_LOGICAL_TYPES = {
    ("int", "date"): pa.date32(),
    ("long", "timestamp-millis"): pa.timestamp("ms", "UTC"),
    ("long", "timestamp-micros"): pa.timestamp("us", "UTC"),
}
_FLOAT_LAYOUTS = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}
_DECIMAL_BYTES = 16
_VARINT_BYTES = 10


def to_arrow_type(schema: Any) -> pa.DataType:
    """Return the Arrow type that ``decode_batch`` produces for an Avro schema."""
    return decode_batch(pa.array([], pa.binary()), schema).type


def decode_batch(payloads: pa.Array, schema: Any) -> pa.Array:
    """Decode each payload, returning null if it is null or doesn't start with a complete, valid Avro datum."""
    not_null = payloads.is_valid().to_numpy(zero_copy_only=False)
    decoder = _BatchDecoder(payloads.drop_null().cast(pa.large_binary()))
    values = decoder.read(schema, np.arange(not_null.sum()))
    is_valid = not_null.copy()
    is_valid[not_null] = decoder.sound
    return values.take(pa.array(np.cumsum(not_null) - 1, mask=~is_valid))


class _BatchDecoder:
    """Decoder that tracks a read offset per payload. ``rows`` holds the ascending indices of the payloads to read."""

    def __init__(self, payloads: pa.LargeBinaryArray) -> None:
        # Values are read before the bounds check, so the last payload needs trailing padding.
        padding = pa.array([bytes(_VARINT_BYTES)], pa.large_binary())
        _, offsets, self.buffer = pa.concat_arrays([payloads, padding]).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(payloads) + 1)
        self.bytes = np.frombuffer(self.buffer, np.uint8)
        self.position = bounds[:-1].copy()
        self.end = bounds[1:]
        self.sound = np.ones(len(payloads), bool)

    def read(self, schema: Any, rows: np.ndarray) -> pa.Array:
        if isinstance(schema, list):
            return self._union(schema, rows)
        avro_type = schema["type"]
        if avro_type == "null":
            return pa.nulls(len(rows), pa.string())
        if avro_type == "boolean":
            return pa.array(self._fixed(rows, 1)[:, 0] == 1)
        if avro_type in ("int", "long"):
            return self._integer(schema, rows)
        if avro_type in _FLOAT_LAYOUTS:
            return pa.array(
                self._fixed(rows, _FLOAT_LAYOUTS[avro_type].itemsize).view(
                    _FLOAT_LAYOUTS[avro_type]
                )[:, 0]
            )
        if avro_type in ("bytes", "string", "fixed"):
            return self._sized(schema, rows)
        if avro_type == "enum":
            return pa.array(schema["symbols"]).take(
                self._choice(rows, len(schema["symbols"]))
            )
        if avro_type == "record":
            return self._record(schema, rows)
        return self._collection(schema, rows)

    def _skip(self, schema: Any, rows: np.ndarray) -> None:
        """Skip a value with the same validation as ``read``, but without copying strings or bytes."""
        if isinstance(schema, list):
            branch_indices = self._choice(rows, len(schema))
            for index, branch in enumerate(schema):
                if branch["type"] != "null":
                    self._skip(branch, rows[branch_indices == index])
        elif schema["type"] in ("bytes", "string") and "logicalType" not in schema:
            self._advance(rows, self._varint(rows))
        else:
            self.read(schema, rows)

    def _fail(self, rows: np.ndarray) -> None:
        self.sound[rows] = False
        self.position[rows] = self.end[rows]

    def _advance(
        self, rows: np.ndarray, lengths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self.position[rows]
        in_bounds = (lengths >= 0) & (lengths <= self.end[rows] - starts)
        stops = starts + lengths * in_bounds
        self.position[rows] = stops
        self._fail(rows[~in_bounds])
        return starts, stops

    def _fixed(self, rows: np.ndarray, width: int) -> np.ndarray:
        starts, _ = self._advance(rows, width)
        return self.bytes.take(starts[:, None] + np.arange(width), mode="clip")

    def _varint(self, rows: np.ndarray) -> np.ndarray:
        starts = self.position[rows]
        zigzag = np.zeros(len(rows), np.uint64)
        lengths = np.zeros(len(rows), np.int8)
        has_more = np.ones(len(rows), bool)
        for byte_index in range(_VARINT_BYTES):
            byte = self.bytes[byte_index:].take(starts) * has_more
            zigzag |= (byte & 0x7F).astype(np.uint64) << 7 * byte_index
            lengths += has_more
            has_more = byte >= 0x80
            if not has_more.any():
                break
        lengths[has_more] = -1
        self._advance(rows, lengths)
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)

    def _choice(self, rows: np.ndarray, num_options: int) -> np.ndarray:
        indices = self._varint(rows)
        out_of_range = (indices < 0) | (indices >= num_options)
        self._fail(rows[out_of_range])
        return np.where(out_of_range, 0, indices)

    def _integer(self, schema: dict[str, Any], rows: np.ndarray) -> pa.Array:
        numbers = self._varint(rows)
        if schema["type"] == "int":
            self._fail(rows[numbers != numbers.astype(np.int32)])
            numbers = numbers.astype(np.int32)
        values = pa.array(
            numbers, _LOGICAL_TYPES.get((schema["type"], schema.get("logicalType")))
        )
        return (
            values.cast(pa.timestamp("us", "UTC"), safe=False)
            if pa.types.is_timestamp(values.type)
            else values
        )

    def _sized(self, schema: dict[str, Any], rows: np.ndarray) -> pa.Array:
        starts, stops = self._advance(
            rows, schema["size"] if schema["type"] == "fixed" else self._varint(rows)
        )
        if schema.get("logicalType") == "decimal" and schema["precision"] <= 38:
            return self._decimal(
                pa.decimal128(schema["precision"], schema.get("scale", 0)),
                rows,
                starts,
                stops,
            )
        # View the buffer as alternating value and gap segments; taking every other segment copies only the values.
        bounds = np.append(np.column_stack([starts, stops]), len(self.bytes))
        segments = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(rows), [None, pa.py_buffer(bounds), self.buffer]
        )
        values = segments.take(np.arange(0, len(segments), 2)).cast(pa.binary())
        return values.view(pa.string()) if schema["type"] == "string" else values

    def _decimal(
        self,
        kind: pa.Decimal128Type,
        rows: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> pa.Array:
        negative = ((stops > starts) & (self.bytes[starts] >= 0x80))[:, None]
        offsets = stops[:, None] - 1 - np.arange(_DECIMAL_BYTES)
        padded = np.where(
            offsets >= starts[:, None],
            self.bytes.take(offsets, mode="clip"),
            negative * np.uint8(0xFF),
        )
        low, high = np.where(negative, ~padded, padded).view("<u8").T
        limit_high, limit_low = divmod(10**kind.precision, 2**64)
        below_limit = low < np.uint64(limit_low) - negative[:, 0]
        in_range = (stops - starts <= _DECIMAL_BYTES) & (
            (high < limit_high) | ((high == limit_high) & below_limit)
        )
        self._fail(rows[~in_range])
        return pa.Array.from_buffers(
            kind, len(rows), [None, pa.py_buffer(padded * in_range[:, None])]
        )

    def _record(self, schema: dict[str, Any], rows: np.ndarray) -> pa.Array:
        columns = {}
        for field in schema["fields"]:
            if field.get("skip"):
                self._skip(field["type"], rows)
            else:
                columns[field["name"]] = self.read(field["type"], rows)
        columns = columns or {"_empty": pa.nulls(len(rows), pa.bool_())}
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _union(self, branches: list[Any], rows: np.ndarray) -> pa.Array:
        branch_indices = self._choice(rows, len(branches))
        members = []
        for index, branch in enumerate(branches):
            if branch["type"] != "null" or len(branches) == 1:
                matches = branch_indices == index
                members.append(
                    self.read(branch, rows[matches]).take(
                        pa.array(np.cumsum(matches) - 1, mask=~matches)
                    )
                )
        if len(members) == 1:
            return members[0]
        return pa.StructArray.from_arrays(
            members, [f"member{index}" for index in range(len(members))]
        )

    def _collection(self, schema: dict[str, Any], rows: np.ndarray) -> pa.Array:
        """Decode arrays or maps, reading the next item of every row on each iteration."""
        entry_fields = [
            {"name": "key", "type": {"type": "string"}},
            {"name": "value", "type": schema.get("values")},
        ]
        item_schema = (
            schema["items"]
            if schema["type"] == "array"
            else {"type": "record", "fields": entry_fields}
        )
        remaining_in_block = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        parent_chunks, item_chunks = [], []
        while len(active) or not item_chunks:
            at_block_start = active[remaining_in_block[active] == 0]
            counts = self._varint(rows[at_block_start])
            # A negative count is followed by the block's size in bytes, which isn't needed.
            self._varint(rows[at_block_start[counts < 0]])
            remaining_in_block[at_block_start] = np.abs(counts)
            remaining_bytes = (
                self.end[rows[at_block_start]] - self.position[rows[at_block_start]]
            )
            self._fail(
                rows[
                    at_block_start[remaining_in_block[at_block_start] > remaining_bytes]
                ]
            )
            active = active[(remaining_in_block[active] > 0) & self.sound[rows[active]]]
            parent_chunks.append(active)
            item_chunks.append(self.read(item_schema, rows[active]))
            remaining_in_block[active] -= 1
        parent_indices = np.concatenate(parent_chunks)
        values = pa.concat_arrays(item_chunks).take(
            np.argsort(parent_indices, kind="stable")
        )
        offsets = pa.array(
            np.append(0, np.bincount(parent_indices, minlength=len(rows)).cumsum()),
            pa.int32(),
        )
        if schema["type"] == "array":
            return pa.ListArray.from_arrays(offsets, values)
        return pa.MapArray.from_arrays(
            offsets, values.field("key"), values.field("value")
        )
