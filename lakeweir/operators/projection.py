"""Projection, union and repartitioning operators."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from lakeweir.functions.columns import quoted
from lakeweir.sources.scratch import save

TASK_BYTES_SETTING = "spark.lakeweir.taskBytes"
DEFAULT_TASK_BYTES = 256 * 1024 * 1024
_ROWS_PER_FILE = 50_000


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    Catalyst inlines a projected expression into every downstream filter that uses it, which would parse a
    document once per filtered field. Passing the values through a generator acts as an optimization barrier.
    """
    other_columns = [quoted(name) for name in rows.columns if name not in columns]
    column_list = ", ".join(map(quoted, columns))
    return rows.withColumns(columns).selectExpr(
        *other_columns, f"inline(array(struct({column_list})))"
    )


def conform_to_schema(
    rows: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    fill_missing: bool = False,
) -> DataFrame:
    """Select and cast the columns of ``schema`` in schema order, followed by the ``keep`` columns.

    Other columns are dropped. Missing columns raise ``ValueError``, or are filled with nulls if ``fill_missing`` is set.
    """
    input_types = {field.name: field.dataType.simpleString() for field in rows.schema}
    missing = [name for name in schema.names if name not in input_types]
    if missing and not fill_missing:
        raise ValueError(f"The rows lack the columns {missing}")

    def build_cast_expr(name: str, data_type: str) -> str:
        if input_types.get(name) == data_type:
            return quoted(name)
        return f"CAST({quoted(name) if name in input_types else 'NULL'} AS {data_type}) AS {quoted(name)}"

    columns = [
        build_cast_expr(field.name, field.dataType.simpleString()) for field in schema
    ]
    return rows.selectExpr(*columns, *map(quoted, keep))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive parsing if its partitions would occupy fewer than half of the cores.

    A small, highly compressed file can take minutes to parse. Large inputs and streams are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by unique ``keys`` across the whole cluster before a step with high fan-out.

    Adaptive query execution sizes partitions by their input, which is far too coarse when each row expands
    into hundreds. Downstream aggregations that include ``keys`` reuse this partitioning.
    """
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *keys)


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by nearly unique ``keys``, targeting the in-memory size per task set by ``TASK_BYTES_SETTING``.

    Spark sizes scans and shuffles by compressed bytes, which greatly underestimates the memory needed to sort
    repetitive data, so the input is materialized and measured first. Downstream aggregations by ``keys`` reuse
    this partitioning.
    """
    if rows.isStreaming:
        return rows
    spark = rows.sparkSession
    materialized = save(rows, _ROWS_PER_FILE)
    num_partitions = math.ceil(
        materialized.memory_bytes
        / int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    )
    return materialized.rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )
