"""The ``warc`` Spark data source: one row per record of the ``.warc`` and ``.warc.gz`` files at or under a path.

Read options:

- ``fields``: comma-separated extra header fields to return as columns. ``WARC-Page-ID`` becomes ``page_id``.
- ``payloads``: ``false`` reads headers only, and leaves ``http_status`` and ``payload`` null.
- ``maxPartitionBytes``: files are packed into partitions of about this size, and larger compressed ones are split.

Comparison, ``IN``, null and substring filters on any header column are pushed down and evaluated before a record's
block is read. The writer accepts the same columns and the options ``fields``, ``maxFileBytes`` and ``compression``
(``gzip`` or ``none``). Paths are opened with Arrow, which supports local files, HDFS and the common object stores.
"""

from __future__ import annotations

import io
import math
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from http.client import responses
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api

from lakeweir.llm.warc_records import encode_record, read_records, parse_http_message
from lakeweir.operators.projection import evaluate_once

# Maps column names to the standard header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
DEFAULT_PARTITION_BYTES = 32 << 20
DEFAULT_FILE_BYTES = 256 << 20
BATCH_BYTES = 4 << 20

_ROW_BYTES = 1_024
_IN_PROGRESS_SUFFIX = ".open"
_COMPARISONS: Mapping[type, Callable[[object, object], bool]] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options: object
) -> DataFrame:
    """Read the records matching ``where``. A path with no archives yields no rows; a corrupt archive fails the job.

    Spark 4.1 caches the filters last pushed into a loaded Python data source and would apply them to every other
    query on the same DataFrame. To avoid this, only ``where`` is pushed down, and Spark evaluates any later filters.
    """
    records = (
        _register_data_source(spark)
        .read.format(WarcSource.name())
        .options(**options)
        .load(path)
        .where(where)
    )
    return evaluate_once(records, **{name: records[name] for name in records.columns})


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append records to a directory as WARC files. Output of failed or duplicate task attempts is never committed."""
    _register_data_source(records.sparkSession)
    records.write.format(WarcSource.name()).options(**options).mode("append").save(path)


class WarcSource(api.DataSource):
    """Spark data source for the WARC format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        spark_types = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
        return ", ".join(
            f"`{field.name}` {spark_types[field.type]}"
            for field in _schema(self.options)
        )

    def reader(self, schema: api.StructType) -> WarcReader:
        return WarcReader(self.options, schema.names)

    def writer(self, schema: api.StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are only ever added; use the mode 'append'")
        return WarcWriter(self.options)


class FileRange(NamedTuple):
    """A file split covering the records that start in the byte range ``[start, end)``."""

    path: str
    start: int
    end: int


class WarcReader(api.DataSourceReader):
    """Packs file splits into partitions, and decodes only the blocks of records that pass the pushed filters."""

    def __init__(self, options: Mapping[str, str], columns: Sequence[str]) -> None:
        self._path = options["path"]
        self._fields = _header_columns(options)
        self._schema = pa.schema([_schema(options).field(name) for name in columns])
        self._reads_blocks = options.get("payloads", "true").lower() != "false"
        self._partition_bytes = int(
            options.get("maxPartitionBytes", DEFAULT_PARTITION_BYTES)
        )
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = [
            condition
            for condition in filters
            if _get_filter_column(condition) in self._fields
        ]
        return [condition for condition in filters if condition not in self._filters]

    def partitions(self) -> list[api.InputPartition]:
        filesystem, path = _resolve_filesystem(self._path)
        files = filesystem.get_file_info([path])
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        sizes = {
            split: split.end - split.start
            for file in files
            for split in self._split(file)
        }
        groups, group_bytes = [[]], 0
        for split in sorted(sizes, key=lambda split: (-sizes[split], split)):
            if group_bytes and group_bytes + sizes[split] > self._partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += sizes[split]
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(self._read_range, partition.value)):
            rows.append(row)
            buffered_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _split(self, file: fs.FileInfo) -> list[FileRange]:
        num_splits = (
            max(1, math.ceil(file.size / self._partition_bytes))
            if file.path.endswith(".gz")
            else 1
        )
        offsets = [file.size * i // num_splits for i in range(num_splits + 1)]
        return [FileRange(file.path, start, end) for start, end in pairwise(offsets)]

    def _read_range(self, split: FileRange) -> Iterator[dict[str, object]]:
        filesystem, _ = _resolve_filesystem(self._path)
        path, start, end = split
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
            try:
                for record in read_records(file, start, end):
                    row = {
                        column: record.header.get(name.lower())
                        for column, name in self._fields.items()
                    }
                    row |= {
                        "content_length": int(row["content_length"]),
                        "file": path,
                        "offset": record.offset,
                    }
                    if not all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        continue
                    if self._reads_blocks:
                        block = record.read_block()
                        row["http_status"], row["payload"] = (
                            parse_http_message(block)
                            if _is_http(row)
                            else (None, block)
                        )
                    yield row
            except ValueError as error:
                raise ValueError(f"{path} is not a sound WARC file: {error}") from error


@dataclass
class WrittenFiles(api.WriterCommitMessage):
    """Commit message with the final paths of the files written by a task."""

    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes size-limited temporary files that readers ignore, and renames those of successful attempts on commit."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._fields = _header_columns(options)
        self._file_bytes = int(options.get("maxFileBytes", DEFAULT_FILE_BYTES))
        self._suffix = {"gzip": ".warc.gz", "none": ".warc"}[
            options.get("compression", "gzip")
        ]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        slices = (
            batch.slice(start, 100)
            for batch in iterator
            for start in range(0, len(batch), 100)
        )
        records = (self._encode(row) for rows in slices for row in rows.to_pylist())
        paths = []
        for first_record in records:
            paths.append(f"{output_dir}/{uuid.uuid4().hex}{self._suffix}")
            with filesystem.open_output_stream(
                paths[-1] + _IN_PROGRESS_SUFFIX, compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return WrittenFiles(paths)

    def commit(self, messages: list[WrittenFiles]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path + _IN_PROGRESS_SUFFIX, path)

    def _encode(self, row: Mapping[str, object]) -> bytes:
        block = row.get("payload") or b""
        if _is_http(row):
            status = row.get("http_status") or 200
            block = (
                f"HTTP/1.1 {status} {responses.get(status, '')}\r\n\r\n".encode()
                + block
            )
        header = {name: row.get(column) for column, name in self._fields.items()}
        return encode_record(header, block, compress=self._suffix.endswith(".gz"))


def _register_data_source(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        "/" + path[5:].lstrip("/") if path.startswith("file:") else path
    )


def _header_columns(options: Mapping[str, str]) -> dict[str, str]:
    extra_fields = [
        name.strip() for name in options.get("fields", "").split(",") if name.strip()
    ]
    return FIELDS | {
        name.lower().removeprefix("warc-").replace("-", "_"): name
        for name in extra_fields
    }


def _schema(options: Mapping[str, str]) -> pa.Schema:
    header_types = dict.fromkeys(_header_columns(options), pa.string()) | {
        "content_length": pa.int64()
    }
    other_types = {
        "file": pa.string(),
        "offset": pa.int64(),
        "http_status": pa.int64(),
        "payload": pa.binary(),
    }
    return pa.schema(header_types | other_types)


def _is_http(row: Mapping[str, object]) -> bool:
    return (row.get("content_type") or "").lower().startswith("application/http")


def _get_filter_column(condition: api.Filter) -> str | None:
    """Return the column a filter references, or ``None`` if ``_evaluate_filter`` does not support the filter."""
    if isinstance(condition, api.Not):
        return _get_filter_column(condition.child)
    is_supported = isinstance(
        condition, (api.IsNull, api.IsNotNull, api.EqualNullSafe, api.In, *_COMPARISONS)
    )
    return condition.attribute[0] if is_supported else None


def _evaluate_filter(condition: api.Filter, row: Mapping[str, object]) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where null is neither true nor false."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, api.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
