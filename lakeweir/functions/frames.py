"""Schema Registry wire format: a zero magic byte, a big-endian unsigned 4-byte schema ID, then the payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeweir.functions.columns import ColumnOrName

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5


def encode_header(schema_id: int) -> bytes:
    """Encode the message header for a schema ID."""
    return MAGIC_BYTE + schema_id.to_bytes(HEADER_BYTES - 1, "big")


def frame_header(message: ColumnOrName) -> Column:
    """Return the header bytes without validation. Comparing them is cheaper than decoding the schema ID."""
    return F.substring(message, 1, HEADER_BYTES)


def frame_schema_id(message: ColumnOrName) -> Column:
    """Return the message's schema ID, or null if it has no valid header."""
    is_framed = (F.octet_length(message) >= HEADER_BYTES) & (
        F.substring(message, 1, 1) == F.lit(MAGIC_BYTE)
    )
    return F.when(
        is_framed, F.conv(F.hex(F.substring(message, 2, 4)), 16, 10).cast("bigint")
    )


def frame_body(message: ColumnOrName) -> Column:
    """Return the payload bytes that follow the header."""
    return F.substr(message, F.lit(HEADER_BYTES + 1))
