"""Conversions from CDC connector wire encodings to Spark values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lakeweir.functions.columns import ColumnOrName

# Debezium temporal type names, as they appear in a schema's "connect.name".
DATE = "io.debezium.time.Date"
MICRO_TIME = "io.debezium.time.MicroTime"
TIMESTAMP = "io.debezium.time.Timestamp"
MICRO_TIMESTAMP = "io.debezium.time.MicroTimestamp"
ZONED_TIMESTAMP = "io.debezium.time.ZonedTimestamp"
TEMPORAL_ENCODINGS = (DATE, MICRO_TIME, TIMESTAMP, MICRO_TIMESTAMP, ZONED_TIMESTAMP)

_MICROS_PER_UNIT = {"millis": 1000, "micros": 1}
_HEX_DIGITS = "0123456789ABCDEF"
_LONG_DIGITS = 18


def epoch_to_timestamp(epoch_time: ColumnOrName, unit: str) -> Column:
    """Convert epoch ``millis`` or ``micros`` to a timestamp, or null on overflow."""
    return F.timestamp_micros(
        F.try_multiply(epoch_time, F.expr(f"{_MICROS_PER_UNIT[unit]}L"))
    )


def epoch_days_to_date(days: ColumnOrName) -> Column:
    """Convert days since 1970-01-01 to a date."""
    return F.date_from_unix_date(days)


def day_micros_to_timestamp(micros: ColumnOrName) -> Column:
    """Convert microseconds since midnight to a timestamp on 1970-01-01 UTC."""
    return F.timestamp_micros(micros)


def local_epoch_to_utc(epoch_time: ColumnOrName, unit: str, source_zone: str) -> Column:
    """Convert epoch ``millis`` or ``micros`` representing local time in ``source_zone`` to a UTC timestamp."""
    return F.to_utc_timestamp(epoch_to_timestamp(epoch_time, unit), source_zone)


def zoned_to_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string with a time zone as a timestamp, or return null if it is invalid."""
    return F.try_to_timestamp(text)


def decode_temporal(value: ColumnOrName, encoding: str, source_zone: str) -> Column:
    """Decode a value in one of the ``TEMPORAL_ENCODINGS`` to a date or timestamp."""
    if encoding == DATE:
        return epoch_days_to_date(value)
    if encoding == MICRO_TIME:
        return day_micros_to_timestamp(value)
    if encoding == TIMESTAMP:
        return local_epoch_to_utc(value, "millis", source_zone)
    if encoding == MICRO_TIMESTAMP:
        return local_epoch_to_utc(value, "micros", source_zone)
    if encoding == ZONED_TIMESTAMP:
        return zoned_to_timestamp(value)
    raise ValueError(f"Unknown temporal encoding: {encoding!r}")


def unscaled_bytes_to_decimal(
    unscaled: ColumnOrName, decimal_type: DecimalType
) -> Column:
    """Decode an unscaled big-endian two's complement integer to a decimal, or null on overflow."""
    hex_digits = F.hex(unscaled)
    is_negative = hex_digits >= "8"
    if decimal_type.precision <= _LONG_DIGITS:
        return _long_decimal(hex_digits, is_negative, decimal_type)
    # A negative number's magnitude is its inverted bits plus one.
    inverted = F.translate(hex_digits, _HEX_DIGITS, _HEX_DIGITS[::-1])
    padded = F.concat(
        F.lit("0" * 32), F.when(is_negative, inverted).otherwise(hex_digits)
    )
    high, low = [
        F.conv(F.substring(padded, start, 16), 16, 10).cast("decimal(20,0)")
        for start in (-32, -16)
    ]
    magnitude = F.try_add(
        F.try_multiply(high, F.expr(f"{2**64}BD")), low + is_negative.cast("int")
    )
    text = F.concat(
        F.when(is_negative, "-").otherwise(""),
        magnitude.cast("string"),
        F.lit(f"E-{decimal_type.scale}"),
    )
    return F.when(
        F.length(F.ltrim(padded, F.lit("0"))) <= 32, text.try_cast(decimal_type)
    )


def _long_decimal(
    hex_digits: Column, is_negative: Column, decimal_type: DecimalType
) -> Column:
    """Decode a decimal that fits in 64 bits (the common case) with a single signed conversion."""
    sign_digit = F.when(is_negative, "F").otherwise("0")
    unscaled = F.conv(F.lpad(F.substring(hex_digits, -16, 16), 16, sign_digit), 16, -10)
    fits_in_long = F.length(F.ltrim(hex_digits, sign_digit)) < 16
    return F.when(
        fits_in_long,
        F.concat(unscaled, F.lit(f"E-{decimal_type.scale}")).try_cast(decimal_type),
    )
