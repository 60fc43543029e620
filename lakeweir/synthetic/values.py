"""SQL expressions that generate random values matching a source column's type.

Each value is derived from a hash of the seed, a salt and the row number. The same seed therefore produces
the same rows regardless of partitioning, and a task retried after executor loss produces the same output.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from lakeweir.functions.clock import SECONDS_PER_DAY, MICROS_PER_SECOND
from lakeweir.functions.columns import quoted
from lakeweir.ingest.metadata import IDENTITY_MARKERS, with_lake_types

NULL_CHANCE = 0.1
DEFAULT_TEXT_LENGTH = 255
MAX_TEXT_LENGTH = 1000
UNKNOWN_TYPE_TEXT_LENGTH = 50
MAX_BINARY_BYTES = 1024
TEXT_TYPES = (
    "char",
    "varchar",
    "text",
    "tinytext",
    "mediumtext",
    "longtext",
    "nchar",
    "nvarchar",
    "ntext",
)
# Value bits per integer type, and digits before and after the decimal point per float type.
INTEGER_BITS = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}
FLOAT_DIGITS = {"float": (4, 2), "real": (4, 2), "double": (6, 3)}

_UUID_LENGTH = 36
_DIGEST_BYTES = 64
_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class ColumnSpec:
    """A column to generate. ``length`` is the first number in its declared type, such as 6 in ``datetime(6)``."""

    name: str
    source_type: str
    spark_type: str
    length: int | None = None
    nullable: bool = True
    is_key: bool = False
    is_identity: bool = False

    @property
    def counts_rows(self) -> bool:
        """Whether the column is populated with the row number, which keeps generated keys unique."""
        return self.is_identity or (
            self.is_key and self.spark_type in ("int", "bigint")
        )


def build_column_specs(
    table_columns: DataFrame, keys: Sequence[str] = ()
) -> list[ColumnSpec]:
    """Build one table's column specs from its catalog rows. The key is ``keys`` plus the columns flagged PRI."""
    specs = []
    for column in sorted(
        with_lake_types(table_columns).collect(),
        key=lambda column: column.ordinal_position,
    ):
        length_match = re.search(r"\((\d+)", column.column_type)
        length = int(length_match[1]) if length_match else None
        if column.dialect == "mssql" and (column.character_maximum_length or 0) > 0:
            length = column.character_maximum_length
        source_type = column.data_type.lower()
        spark_type = (
            "boolean" if (source_type, length) == ("tinyint", 1) else column.spark_type
        )
        is_key = column.column_name in keys or column.column_key == "PRI"
        nullable = column.is_nullable == "YES"
        is_identity = column.extra in IDENTITY_MARKERS
        specs.append(
            ColumnSpec(
                column.column_name,
                source_type,
                spark_type,
                length,
                nullable,
                is_key,
                is_identity,
            )
        )
    if not specs:
        raise LookupError("The column catalog doesn't list the table")
    return specs


@dataclass(frozen=True)
class SeededSampler:
    """Builds SQL for seeded random values keyed on ``row_number``. Dates fall in the inclusive range ``years``."""

    seed: int
    row_number: str
    years: tuple[int, int] = (2020, 2025)

    def bits(self, salt: str) -> str:
        """Return SQL for 64 random bits, independent for each ``salt``."""
        return f"xxhash64({self.seed}L, X'{salt.encode().hex()}', {self.row_number})"

    def below(self, salt: str, bound: int | str) -> str:
        """Return SQL for a random integer in ``[0, bound)``."""
        return f"pmod({self.bits(salt)}, {bound})"

    def fraction(self, salt: str) -> str:
        """Return SQL for a random double in ``[0, 1)``."""
        return f"(shiftrightunsigned({self.bits(salt)}, 11) / {2**53}D)"

    def column(self, spec: ColumnSpec) -> str:
        """Return SQL that generates a column's value, aliased to the column name."""
        value = f"CAST({self._value(spec)} AS {spec.spark_type})"
        if spec.nullable and not (spec.is_key or spec.is_identity):
            value = f"IF({self.fraction(spec.name + '/null')} < {NULL_CHANCE}, NULL, {value})"
        return f"{value} AS {quoted(spec.name)}"

    def _value(self, spec: ColumnSpec) -> str:
        name, spark_type = spec.name, spec.spark_type
        if spec.counts_rows:
            return self.row_number
        if spark_type == "boolean":
            return f"{self.bits(name)} < 0"
        if spark_type in INTEGER_BITS:
            return f"shiftrightunsigned({self.bits(name)}, {64 - INTEGER_BITS[spec.source_type]})"
        if spark_type in FLOAT_DIGITS:
            integer_digits, scale = FLOAT_DIGITS[spec.source_type]
            return f"(1 + {self.below(name, 10 ** (integer_digits + scale) - 1)}) / {10**scale}D"
        if spark_type.startswith("decimal"):
            return self._decimal(name, *map(int, re.findall(r"\d+", spark_type)))
        if spark_type == "binary":
            max_length = min(spec.length or MAX_BINARY_BYTES, MAX_BINARY_BYTES)
            return self._bytes(name, self._length(name, max_length))
        if spark_type in ("date", "timestamp"):
            return self._moment(spec)
        return self._text(spec)

    def _decimal(self, name: str, precision: int, scale: int) -> str:
        digit_groups = [
            f"lpad({self.below(f'{name}/{n}', 10**9)}, 9, '0')"
            for n in range(math.ceil(precision / 9))
        ]
        digits = f"right(concat({', '.join(digit_groups)}), {precision})"
        return f"concat(greatest({digits}, '{'1'.zfill(precision)}'), 'E-{scale}')"

    def _moment(self, spec: ColumnSpec) -> str:
        start_day, end_day = [
            (date(year, 1, 1) - _EPOCH).days
            for year in (self.years[0], self.years[1] + 1)
        ]
        day = f"({start_day} + {self.below(spec.name, end_day - start_day)})"
        if spec.spark_type == "date":
            return f"date_from_unix_date(int({day}))"
        micros_per_day = SECONDS_PER_DAY * MICROS_PER_SECOND
        resolution_micros = 10 ** (6 - min(spec.length or 0, 6))
        time_of_day = f"{self.below(spec.name + '/time', micros_per_day // resolution_micros)} * {resolution_micros}"
        midnight = "0" if spec.source_type == "time" else f"{day} * {micros_per_day}"
        return f"timestamp_micros({midnight} + {time_of_day})"

    def _text(self, spec: ColumnSpec) -> str:
        max_length = UNKNOWN_TYPE_TEXT_LENGTH
        if spec.source_type in TEXT_TYPES:
            max_length = min(spec.length or DEFAULT_TEXT_LENGTH, MAX_TEXT_LENGTH)
        if spec.source_type == "uniqueidentifier" or (
            spec.is_key and max_length >= _UUID_LENGTH
        ):
            hex_digest = f"md5(concat({self.bits(spec.name)}, '/', {self.row_number}))"
            return f"regexp_replace({hex_digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})', '$1-$2-4$3-a$4-')"
        length = self._length(spec.name, max_length)
        encoded = f"base64({self._bytes(spec.name, length)})"
        alphanumeric = (
            f"replace(replace(replace({encoded}, '\\r\\n'), '+', 'e'), '/', 't')"
        )
        return f"left({alphanumeric}, {length})"

    def _length(self, name: str, max_length: int) -> str:
        return f"(1 + int({self.below(name, max_length)}))"

    def _bytes(self, name: str, num_bytes: str) -> str:
        """Return SQL that expands one random value to ``num_bytes`` bytes, hashing only the blocks the row needs."""
        digest = f"sha2(concat({self.bits(name)}, '/', _n), {8 * _DIGEST_BYTES})"
        blocks = (
            f"transform(sequence(0, {num_bytes} div {_DIGEST_BYTES}), _n -> {digest})"
        )
        return f"substring(unhex(array_join({blocks}, '')), 1, {num_bytes})"
