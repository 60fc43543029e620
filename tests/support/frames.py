"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeweir.sources.datasets import SCHEMAS
from lakeweir.sources.scratch import create_literal_df

BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2026-01-01 00:00:00 UTC."""
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def create_dataset_df(
    spark: SparkSession, dataset_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with a raw dataset's schema, filling missing columns with null."""
    schema = StructType.fromDDL(SCHEMAS[dataset_name])
    return create_literal_df(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def add_dataset_file(
    data_dir: Path, dataset_name: str, rows: Iterable[Mapping[str, Any]]
) -> None:
    """Append a Parquet part file to a raw dataset in ``data_dir``."""
    dataset_dir = data_dir / f"{dataset_name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[dataset_name]))
    )
    pq.write_table(
        table, dataset_dir / f"part-{len(list(dataset_dir.iterdir()))}.parquet"
    )


def load(data_dir: str, dataset_name: str) -> list[dict[str, Any]]:
    """Read a dataset without Spark."""
    return pq.read_table(f"{data_dir}/{dataset_name}.parquet").to_pylist()


def collect_as_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence[Any] | Mapping[str, Any]]
) -> None:
    """Assert that rows match the expected tuples or dicts in any order, counting duplicates, with 1e-9 float tolerance."""
    columns = df.columns
    expected_rows = [
        tuple(row[name] for name in columns) if isinstance(row, Mapping) else tuple(row)
        for row in expected
    ]
    actual_rows = [tuple(row.values()) for row in collect_as_dicts(df)]
    for got, want in zip(
        sorted(actual_rows, key=_sort_key),
        sorted(expected_rows, key=_sort_key),
        strict=False,
    ):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query over the same datasets."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(query)
        assert df.columns == result.columns
        assert_rows(df, result.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _values_match(got: Any, want: Any) -> bool:
    if isinstance(got, float) and isinstance(want, (int, float)):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want


def _sort_key(row: Sequence[Any]) -> list[tuple[int, Any]]:
    def to_sortable(value: Any) -> tuple[int, Any]:
        if value is None or value != value:
            return (0 if value is None else 1, 0)
        return (2, repr(value) if isinstance(value, (dict, list)) else value)

    return [to_sortable(value) for value in row]
