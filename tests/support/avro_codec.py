"""Avro binary encoder and decoder for single values, implemented directly from the specification."""

from __future__ import annotations

import io
import struct
from typing import Any

_FLOAT_FORMATS = {"float": "<f", "double": "<d"}


def encode_wire_format(schema_id: int, body: bytes) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big") + body


def encode(schema: Any, value: Any) -> bytes:
    """Encode a value. Unions use the null branch for None and the first non-null branch otherwise."""
    named_types = _collect_named_types(schema)

    def encode_datum(node: Any, datum: Any) -> bytes:
        if isinstance(node, list):
            branch_index = next(
                i
                for i, branch in enumerate(node)
                if (branch == "null") == (datum is None)
            )
            return encode_varint(branch_index) + encode_datum(node[branch_index], datum)
        node = named_types.get(node, {"type": node}) if isinstance(node, str) else node
        match node["type"]:
            case "null":
                return b""
            case "boolean":
                return bytes([datum])
            case "int" | "long":
                return encode_varint(datum)
            case "float" | "double":
                return struct.pack(_FLOAT_FORMATS[node["type"]], datum)
            case "string":
                return encode_datum("bytes", datum.encode())
            case "bytes":
                return encode_varint(len(datum)) + datum
            case "fixed":
                return datum
            case "enum":
                return encode_varint(node["symbols"].index(datum))
            case "record":
                return b"".join(
                    encode_datum(field["type"], datum.get(field["name"]))
                    for field in node["fields"]
                )
            case "array":
                items = [encode_datum(node["items"], element) for element in datum]
            case _:
                items = [
                    encode_datum("string", key) + encode_datum(node["values"], element)
                    for key, element in datum.items()
                ]
        return (
            encode_varint(len(items)) + b"".join(items) if items else b""
        ) + encode_varint(0)

    return encode_datum(schema, value)


def encode_varint(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def decode(schema: Any, body: bytes) -> Any:
    """Decode the records, unions and primitives that connectors send. Raises ``ValueError`` on a malformed body."""
    named_types = _collect_named_types(schema)
    stream = io.BytesIO(body)

    def read_bytes(count: int) -> bytes:
        if not 0 <= count <= len(body) - stream.tell():
            raise ValueError("The body is cut")
        return stream.read(count)

    def read_varint() -> int:
        zigzag = 0
        for shift in range(0, 70, 7):
            [byte] = read_bytes(1)
            zigzag |= (byte & 0x7F) << shift
            if byte < 0x80:
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise ValueError("The number doesn't end")

    def read_datum(node: Any) -> Any:
        if isinstance(node, list):
            branch_index = read_varint()
            if branch_index not in range(len(node)):
                raise ValueError("No such branch")
            return read_datum(node[branch_index])
        node = named_types.get(node, {"type": node}) if isinstance(node, str) else node
        match node["type"]:
            case "null":
                return None
            case "boolean":
                return read_bytes(1) == b"\1"
            case "int" | "long":
                return read_varint()
            case "float" | "double":
                return struct.unpack(
                    _FLOAT_FORMATS[node["type"]],
                    read_bytes(struct.calcsize(_FLOAT_FORMATS[node["type"]])),
                )[0]
            case "bytes":
                return read_bytes(read_varint())
            case "string":
                return read_bytes(read_varint()).decode()
        return {field["name"]: read_datum(field["type"]) for field in node["fields"]}

    return read_datum(schema)


def _collect_named_types(node: Any) -> dict[str, Any]:
    if isinstance(node, str):
        return {}
    if isinstance(node, list):
        return {
            name: definition
            for branch in node
            for name, definition in _collect_named_types(branch).items()
        }
    named_types = {node["name"]: node} if "name" in node else {}
    return named_types | _collect_named_types(
        [field["type"] for field in node.get("fields", ())]
    )
