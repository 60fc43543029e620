"""Tests for the WARC source and page archive: round trips, filter pushdown, and files written by other tools."""

import base64
import gzip
import hashlib
import io
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F

from lakeweir.llm import plans
from lakeweir.llm.page_archive import archive_pages, list_archived_pages
from lakeweir.llm.warc_records import encode_record, read_records, parse_http_message
from lakeweir.llm.warc_source import WarcReader, read_warc, write_warc
from lakeweir.plans.listing import get_equivalent_sql
from lakeweir.sources.scratch import create_literal_df
from tests.support.frames import (
    assert_matches_sql,
    assert_rows,
    collect_as_dicts,
    load,
    get_physical_plan,
)

PAGE_SCHEMA = "page_id long, url string, html string, payload int, key string"
BLOCKS = [b"", b"WARC/1.1\r\n\r\n", random.Random(1).randbytes(300_000), b"\r\n\r\n"]


def build_expected_listing(html_by_page_id, min_revisit_bytes=0):
    page_ids_by_payload = defaultdict(list)
    for page_id, html in html_by_page_id.items():
        page_ids_by_payload[(html or "").encode()].append(page_id)
    for payload, page_ids in page_ids_by_payload.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for page_id in page_ids:
            is_revisit = page_id < max(page_ids) and len(payload) >= min_revisit_bytes
            yield page_id, len(payload), digest, *(
                ("revisit", max(page_ids)) if is_revisit else ("response", None)
            )


def encode_uncompressed_records():
    return [
        encode_record({"WARC-Type": "resource"}, block, compress=False)
        for block in BLOCKS
    ]


LAYOUTS = {
    "plain": lambda: b"".join(encode_uncompressed_records()),
    "members with lengths": lambda: b"".join(
        encode_record({"WARC-Type": "resource"}, block) for block in BLOCKS
    ),
    "members without lengths": lambda: b"".join(
        map(gzip.compress, encode_uncompressed_records())
    ),
    "one member": lambda: gzip.compress(b"".join(encode_uncompressed_records())),
}


def read_records_from_bytes(content, *byte_range):
    return read_records(io.BufferedReader(io.BytesIO(content)), *byte_range)


def read_blocks_by_range(content, split_offsets):
    ranges = pairwise(sorted({0, *split_offsets, len(content)}))
    return [
        [
            record.read_block()
            for record in read_records_from_bytes(content, *byte_range)
        ]
        for byte_range in ranges
    ]


def read_without_spark(path, *filters, **options):
    reader = WarcReader({"path": str(path), **options}, ["target_uri", "payload"])
    assert not list(reader.pushFilters(list(filters)))
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    # Synthetic data: payloads and a URL that imitate record boundaries.
    html_by_page_id = {
        1: None,
        2: "",
        3: "abc",
        4: "abc",
        9: "주문",
        5: "주문",
        -6: "주문",
    }
    html_by_page_id |= {7: "\r\n\r\nWARC/1.1\r\n", 8: "é" * 3_000_000}
    rows = [
        (n, None if n % 2 else "http://a.test/\r\nWARC-Type: x", html, 0, "clash")
        for n, html in html_by_page_id.items()
    ]
    rows += [
        rows[2],
        (4, "http://a.test", "aaa", 0, None),
        (None, "http://a.test", "no id", 0, None),
    ]
    archive_pages(
        create_literal_df(spark, rows, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes
    )
    assert_rows(
        list_archived_pages(spark, str(tmp_path)),
        build_expected_listing(html_by_page_id, min_revisit_bytes),
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert archive_bytes.count("주문".encode()) == 1


def test_empty_input_produces_empty_listing(spark, tmp_path):
    archive_pages(create_literal_df(spark, [], PAGE_SCHEMA), str(tmp_path / "new"))
    assert_rows(list_archived_pages(spark, str(tmp_path / "new")), [])


def test_sample_pages_round_trip(spark, data_dir):
    expected = build_expected_listing(
        {row["page_id"]: row["html"] for row in load(data_dir, "pages")}
    )
    actual_df = plans.archived_pages(spark, data_dir)
    assert_rows(actual_df, expected)
    assert_matches_sql(actual_df, get_equivalent_sql(plans.archived_pages), data_dir)


def test_filter_pushdown_matches_spark_semantics(spark, tmp_path):
    rows = [
        ("resource", uri, "xy"[n % 2], b"x" * n)
        for n, uri in enumerate(["a/1", "a/2", "b/1", None] * 2)
    ]
    records_df = create_literal_df(
        spark,
        rows,
        "record_type string, target_uri string, x_tag string, payload binary",
    )
    write_warc(
        records_df, str(tmp_path), fields="X-Tag", compression="none", maxFileBytes=1
    )
    assert len(list(tmp_path.glob("*.warc"))) == len(rows)
    for condition in (
        "target_uri LIKE 'a%' AND content_length >= 1 AND x_tag IN ('y', 'z')",
        "NOT target_uri <=> 'a/1' AND x_tag <> 'y' AND length(payload) < 5",
    ):
        actual_df = read_warc(spark, str(tmp_path), condition, fields="X-Tag").select(
            records_df.columns
        )
        expected_df = (
            records_df.withColumn("content_length", F.length("payload"))
            .where(condition)
            .select(records_df.columns)
        )
        assert_rows(actual_df, collect_as_dicts(expected_df))
        assert not re.search(
            r"- (\*\(\d\) )?Filter .*(x_tag|target_uri)", get_physical_plan(actual_df)
        )


def test_filters_do_not_leak_between_queries(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(
            encode_record({"WARC-Type": record_type}, b"") for record_type in "abb"
        )
    )
    records_df = read_warc(spark, str(tmp_path))
    assert (records_df.where("record_type = 'a'").count(), records_df.count()) == (1, 3)


def test_header_filters_follow_sql_null_semantics(tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        encode_record({}, b"") + encode_record({"WARC-Target-URI": "b"}, b"")
    )
    uri_column = ("target_uri",)
    cases = [
        (api.Not(api.EqualTo(uri_column, "a")), ["b"]),
        (api.Not(api.In(uri_column, ("a", None))), []),
    ]
    cases += [(api.IsNull(uri_column), [None])]
    for condition, expected in cases:
        assert [
            row["target_uri"] for row in read_without_spark(tmp_path, condition)
        ] == expected


def test_skipped_payloads_are_not_decoded(tmp_path):
    corrupt_record = bytearray(encode_record({"WARC-Type": "request"}, BLOCKS[2]))
    # Deliberately corrupt the block so that decompressing it fails.
    corrupt_record[100_000:200_000] = bytes(100_000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "resource"}, b"wanted")
    )
    assert [
        row["payload"]
        for row in read_without_spark(
            tmp_path, api.EqualTo(("record_type",), "resource")
        )
    ] == [b"wanted"]
    assert len(read_without_spark(tmp_path, payloads="false")) == 2
    with pytest.raises(ValueError, match="a.warc.gz"):
        read_without_spark(tmp_path)


def test_packs_files_into_partitions_and_ignores_incomplete_files(tmp_path):
    sizes = {
        "a.warc": 150,
        "b.warc.gz": 60,
        "c.warc": 30,
        "d.warc": 20,
        "e.warc.open": 5,
        "notes": 5,
    }
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(
        {"path": f"file:{tmp_path}", "maxPartitionBytes": "100"}, []
    ).partitions()
    assert [
        "".join(path.rpartition("/")[2][0] for path, _, _ in partition.value)
        for partition in partitions
    ] == ["a", "bc", "d"]


def test_large_file_is_split_across_partitions(spark, tmp_path):
    blocks = [random.Random(n).randbytes(2_000) for n in range(190)]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(encode_record({}, block) for block in blocks)
    )
    records_df = read_warc(spark, str(tmp_path), maxPartitionBytes=100_000).select(
        "payload", F.spark_partition_id()
    )
    payloads, partition_ids = zip(*records_df.collect())
    assert sorted(payloads) == sorted(blocks)
    assert (
        len(set(partition_ids)) == 4
        and max(map(partition_ids.count, partition_ids)) < 50
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_each_record_is_read_once_regardless_of_split_offsets(layout):
    content = LAYOUTS[layout]()
    boundary_offsets = [
        max(0, record.offset + delta)
        for record in read_records_from_bytes(content)
        for delta in range(-3, 4)
    ]
    for split_offsets in (
        boundary_offsets,
        range(0, len(content), 70_001),
        [len(content) - 1],
    ):
        assert sum(read_blocks_by_range(content, split_offsets), []) == BLOCKS


def test_archive_nested_in_payload_is_not_parsed_as_records():
    nested_archive = b"".join(
        encode_record({}, random.Random(n).randbytes(900)) for n in range(200)
    )
    blocks = [b"first", nested_archive, b"between", nested_archive]
    content = b"".join(
        gzip.compress(encode_record({}, block, compress=False), compresslevel=0)
        for block in blocks
    )
    assert nested_archive[:5_000] in content
    assert (
        sum(read_blocks_by_range(content, range(0, len(content), 20_011)), []) == blocks
    )


def test_corruption_near_split_boundary_raises():
    members = [
        gzip.compress(encode_record({}, bytes([n]) * 50, compress=False))
        for n in range(9)
    ]
    # Deliberately corrupt the fifth gzip member by zeroing its magic number.
    members[4] = bytes(3) + members[4][3:]
    content = b"".join(members)
    for split_offset in range(1, len(content), 17):
        with pytest.raises(ValueError):
            read_blocks_by_range(content, [split_offset])


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [(), (1, 3), (0, 1, 2, 3)])
def test_all_layouts_support_skipping_blocks(layout, wanted):
    actual = [
        record.read_block() if n in wanted else None
        for n, record in enumerate(read_records_from_bytes(LAYOUTS[layout]()))
    ]
    assert actual == [block if n in wanted else None for n, block in enumerate(BLOCKS)]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("length", [30, 5_000])
def test_truncated_file_raises(layout, length):
    with pytest.raises(ValueError):
        list(read_records_from_bytes(LAYOUTS[layout]()[:length]))


def test_parses_folded_headers_and_chunked_bodies():
    fields = b"warc-TYPE:  response\r\nX-Note: one\r\n\ttwo\r\nContent-Length: 0\r\n"
    [record] = read_records_from_bytes(b"WARC/1.0\r\n" + fields + b"\r\n" * 3)
    assert record.header == {
        "warc-type": "response",
        "x-note": "one two",
        "content-length": "0",
    }
    http_header = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert parse_http_message(http_header + b"2\r\nab\r\n1;x=y\r\nc\r\n0\r\n\r\n") == (
        404,
        b"abc",
    )
    assert parse_http_message(http_header + b"<html>") == (404, b"<html>")
    assert parse_http_message(b"GET / HTTP/1.1\r\n\r\n") == (None, b"")
