"""Test the batch Avro decoder against a reference encoder and the Java Avro library."""

import json
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeweir.sources import avro
from lakeweir.sources.avro import decode_avro, parse_schema
from lakeweir.sources.avro_batch import decode_batch
from lakeweir.sources.scratch import create_literal_df
from tests.support.avro_codec import encode, encode_varint
from tests.support.frames import assert_rows, at


def record(name, /, **fields):
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": key, "type": avro_type} for key, avro_type in fields.items()
        ],
    }


def decode_all(schema, payloads):
    decoded = decode_batch(
        pa.array(payloads, pa.binary()), parse_schema(json.dumps(schema))
    )
    decoded.validate(full=True)
    return decoded.to_pylist(maps_as_pydicts="strict")


ALL_TYPES_SCHEMA = record(
    "Everything",
    flag="boolean",
    small="int",
    large=["long", "null"],
    single="float",
    double=["null", "double"],
    text=["null", "string"],
    raw="bytes",
    pair={"type": "fixed", "name": "Pair", "size": 2},
    suit={"type": "enum", "name": "Suit", "symbols": ["HEARTS", "SPADES"]},
    grid={"type": "array", "items": {"type": "array", "items": ["null", "string"]}},
    counts={"type": "map", "values": "long"},
    first=["null", record("Inner", number="int")],
    second=["null", "Inner"],
)
INTS = st.integers(-(2**31), 2**31 - 1)
LONGS = st.integers(-(2**63), 2**63 - 1)
RECORD_STRATEGY = st.fixed_dictionaries(
    {
        "flag": st.booleans(),
        "small": INTS,
        "large": st.none() | LONGS,
        "single": st.floats(width=32, allow_nan=False),
        "double": st.none() | st.floats(allow_nan=False),
        "text": st.none() | st.text(),
        "raw": st.binary(),
        "pair": st.binary(min_size=2, max_size=2),
        "suit": st.sampled_from(["HEARTS", "SPADES"]),
        "grid": st.lists(
            st.lists(st.none() | st.text(max_size=3), max_size=3), max_size=3
        ),
        "counts": st.dictionaries(st.text(max_size=3), LONGS, max_size=3),
        "first": st.none() | st.fixed_dictionaries({"number": INTS}),
        "second": st.none() | st.fixed_dictionaries({"number": INTS}),
    }
)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | RECORD_STRATEGY, max_size=6), st.binary(max_size=3))
def test_all_types_round_trip_with_trailing_bytes(values, trailing_bytes):
    payloads = [
        value and encode(ALL_TYPES_SCHEMA, value) + trailing_bytes for value in values
    ]
    assert decode_all(ALL_TYPES_SCHEMA, payloads) == values


@settings(deadline=None, database=None, max_examples=30)
@given(RECORD_STRATEGY)
def test_truncated_payload_decodes_to_null_without_affecting_other_rows(value):
    payload = encode(ALL_TYPES_SCHEMA, value)
    payloads = [
        variant
        for length in range(len(payload))
        for variant in (payload[:length], payload)
    ]
    assert decode_all(ALL_TYPES_SCHEMA, payloads) == [None, value] * len(payload)


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=60), max_size=8))
def test_arbitrary_bytes_do_not_raise(payloads):
    assert len(
        decode_batch(
            pa.array(payloads, pa.binary()), parse_schema(json.dumps(ALL_TYPES_SCHEMA))
        )
    ) == len(payloads)


@pytest.mark.parametrize(
    ("schema", "body"),
    [
        (["null", "int"], encode_varint(2) + encode_varint(1)),
        (["null", "int"], encode_varint(-1) + encode_varint(1)),
        ("string", encode_varint(-1)),
        ("string", encode_varint(2**63 - 1) + b"abc"),
        ("int", encode_varint(2**31)),
        ("long", b"\xff" * 11),
        ({"type": "array", "items": "null"}, encode_varint(2**40) + encode_varint(0)),
    ],
)
def test_invalid_values_decode_to_null(schema, body):
    assert decode_all(schema, [body]) == [None]


def test_decodes_arrays_with_size_prefixed_blocks():
    payload = (
        encode_varint(-2)
        + encode_varint(2)
        + encode_varint(1)
        + encode_varint(2)
        + encode_varint(1)
        + encode_varint(3)
        + encode_varint(0)
    )
    assert decode_all({"type": "array", "items": "int"}, [payload]) == [[1, 2, 3]]


@pytest.mark.parametrize("precision", [3, 12, 19, 20, 38])
def test_decimals_are_exact_up_to_their_precision(precision):
    schema = {
        "type": "bytes",
        "logicalType": "decimal",
        "precision": precision,
        "scale": 2,
    }
    limit = 10**precision
    unscaled_values = [
        0,
        1,
        -1,
        127,
        128,
        -128,
        -129,
        limit - 1,
        1 - limit,
        limit,
        -limit,
    ]
    payloads = [
        encode("bytes", n.to_bytes(n.bit_length() // 8 + 1, "big", signed=True))
        for n in unscaled_values
    ]
    assert decode_all(schema, payloads) == [
        Decimal(f"{n}E-2") if abs(n) < limit else None for n in unscaled_values
    ]


def test_converts_date_and_timestamp_logical_types():
    date_type = {"type": "int", "logicalType": "date"}
    timestamp_type = {"type": "long", "logicalType": "timestamp-millis"}
    payload = encode_varint(18641) + encode_varint(1767225601500)
    assert decode_all(record("R", day=date_type, moment=timestamp_type), [payload]) == [
        {"day": date(2021, 1, 14), "moment": at(1.5)}
    ]


@pytest.mark.parametrize(
    "text",
    [
        "not json",
        '{"type": "Unknown"}',
        json.dumps(record("Loop", next=["null", "Loop"])),
        "5",
    ],
)
def test_rejects_invalid_or_unsupported_schemas(text):
    with pytest.raises(ValueError):
        parse_schema(text)


def test_from_avro_schema_is_valid_and_matches_arrow_decoder_type(spark, monkeypatch):
    """Use Spark's schema converter, which is on the classpath even when ``from_avro`` is not."""

    def fake_from_avro(payload, schema_json, options):
        java_schema = spark._jvm.org.apache.avro.Schema.Parser().parse(schema_json)
        sql_type = spark._jvm.org.apache.spark.sql.avro.SchemaConverters.toSqlType(
            java_schema
        )
        return F.lit(None).cast(sql_type.dataType().catalogString())

    decimal_type = {
        "type": "bytes",
        "logicalType": "decimal",
        "precision": 12,
        "scale": 8,
    }
    date_type = {"type": "int", "logicalType": "date"}
    timestamp_type = {"type": "long", "logicalType": "timestamp-millis"}
    order_schema = record(
        "shop.Order",
        rest=ALL_TYPES_SCHEMA,
        price=["null", decimal_type],
        day=date_type,
        moment=timestamp_type,
    )
    schema = parse_schema(json.dumps(order_schema))
    payload = F.lit(b"")
    arrow_df = spark.range(1).select(decode_avro(spark, payload, schema).alias("datum"))
    monkeypatch.setattr(avro, "has_native_avro", lambda spark: True)
    monkeypatch.setattr(avro, "from_avro", fake_from_avro)
    assert (
        spark.range(1).select(decode_avro(spark, payload, schema).alias("datum")).dtypes
        == arrow_df.dtypes
    )


def test_decodes_java_encoded_payloads_in_spark(spark):
    row_schema = record("Value", id="int", name=["null", "string"], day=["null", "int"])
    schema = record(
        "Envelope",
        before=["null", row_schema],
        after=["null", "Value"],
        op="string",
        ts_ms=["null", "long"],
    )
    payloads = [
        bytes.fromhex("020202026102a2a302020202026200027502e09c8db7af66"),
        b"\x02",
        None,
    ]
    df = create_literal_df(spark, [[payload] for payload in payloads], "body binary")
    decoded_df = df.select(
        decode_avro(spark, df.body, parse_schema(json.dumps(schema))).alias("datum")
    )
    before = {"id": 1, "name": "a", "day": 18641}
    after = {"id": 1, "name": "b", "day": None}
    assert_rows(
        decoded_df,
        [
            [{"before": before, "after": after, "op": "u", "ts_ms": 1758712670000}],
            [None],
            [None],
        ],
    )
