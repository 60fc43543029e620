"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from lakeweir.functions.columns import ColumnOrName, quoted
from lakeweir.sources.files import SharedPath, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Per-row and per-field memory overhead in a hash table, in addition to the data itself.
_ROW_OVERHEAD_BYTES = 48
_FIELD_OVERHEAD_BYTES = 16
_VARIABLE_SIZE_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

_temp_folders: ContextVar[list[SharedPath]] = ContextVar("temporary_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Where that is unset, a single-machine session gets a temporary folder. A cluster must set it,
    because its executors don't see each other's disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeweir-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/lakeweir/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class MaterializedResult:
    """A DataFrame materialized to shared storage, with the metrics observed during the write."""

    rows: DataFrame
    memory_bytes: int
    totals: Mapping[str, Any]
    _folder: SharedPath
    _column_bytes: Mapping[str, int]

    def select(self, *columns: ColumnOrName) -> MaterializedResult:
        """Select or rename columns. The size estimate stays an upper bound, and shrinks when selecting only by name."""
        df = self.rows.select(*columns)
        if (
            not all(isinstance(column, str) for column in columns)
            or not {*df.columns} <= self._column_bytes.keys()
        ):
            return replace(self, rows=df, _column_bytes={})
        column_bytes = {name: self._column_bytes[name] for name in df.columns}
        pruned_bytes = sum(self._column_bytes.values()) - sum(column_bytes.values())
        return replace(
            self,
            rows=df,
            memory_bytes=self.memory_bytes - pruned_bytes,
            _column_bytes=column_bytes,
        )

    def where(self, condition: str) -> MaterializedResult:
        """Filter rows. The size estimate stays an upper bound."""
        return replace(self, rows=self.rows.where(condition))

    def discard(self) -> None:
        """Delete the directory created by ``save``. Call this only once no query plan reads the result."""
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage to compute them once and truncate their lineage."""
    return _write(rows)[0]


def save(
    rows: DataFrame, rows_per_file: int | None = None, **aggregates: Column
) -> MaterializedResult:
    """Like ``materialize``, but also estimate the in-memory size and compute ``aggregates`` in the same pass.

    A task reads a limited number of files, so ``rows_per_file`` bounds the rows per task regardless of compression.
    """
    variable_fields = [
        field
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_SIZE_TYPES)
    ]
    size_exprs = [
        "count(*)",
        *[f"coalesce(sum({_byte_size_expr(field)}), 0)" for field in variable_fields],
    ]
    sizes_col = F.expr(f"array({', '.join(size_exprs)}) AS _sizes")
    observation = Observation()
    observed_df = rows.observe(
        observation, sizes_col, *[agg.alias(name) for name, agg in aggregates.items()]
    )
    saved_df, folder = _write(observed_df, rows_per_file)
    metrics = observation.get
    row_count, *data_sizes = metrics.pop("_sizes")
    sizes = dict.fromkeys(rows.columns, row_count * _FIELD_OVERHEAD_BYTES)
    for field, data_size in zip(variable_fields, data_sizes):
        sizes[field.name] += data_size
    return MaterializedResult(
        saved_df,
        row_count * _ROW_OVERHEAD_BYTES + sum(sizes.values()),
        metrics,
        folder,
        sizes,
    )


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like ``materialize``, but bucketed by ``key``. Results with equal bucket counts join on it without a shuffle.

    Each task writes one file per bucket it has rows for, so repartition first if there are many small rows.
    Spark only tracks bucketing for tables, so one is registered in the session catalog until the files are listed.
    """
    spark = rows.sparkSession
    folder = SharedPath(spark, new_folder(spark, "bucketed"))
    table_name = f"spark_catalog.default.lakeweir_{uuid.uuid4().hex}"
    # A table uses the same path for writes and reads, so glob characters in it can't be escaped.
    writer = rows.write.bucketBy(num_buckets, key).option("__globPaths__", False)
    writer.saveAsTable(table_name, "parquet", path=str(folder))
    _temp_folders.get([]).append(folder)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete the block's materialized results on exit, so that a long-running stream doesn't fill shared storage."""
    created_folders: list[SharedPath] = []
    token = _temp_folders.set(created_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def _write(
    rows: DataFrame, rows_per_file: int | None = None
) -> tuple[DataFrame, SharedPath]:
    spark = rows.sparkSession
    folder = SharedPath(spark, new_folder(spark, "saved"))
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    writer.parquet(str(folder))
    _temp_folders.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(escape_glob(str(folder))), folder


def _byte_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return f"{_FIELD_OVERHEAD_BYTES}L * array_size({quoted(field.name)})"
    return f"octet_length(CAST({quoted(field.name)} AS STRING))"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of settings or job results without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
