"""Reports on the tables and columns of all source servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeweir.ingest import metadata
from lakeweir.ingest.metadata import TABLE_ID_COLUMNS
from lakeweir.sources.datasets import read_dataset


def primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each keyed source table with its primary key columns in key order.

    A declared constraint takes precedence over column-level key flags; ``found_in`` records which was used.
    """
    keys_df = metadata.find_primary_keys(
        _read_column_catalog(spark, data_dir),
        read_dataset(spark, data_dir, "key_usage"),
    )
    return keys_df.selectExpr(
        *TABLE_ID_COLUMNS,
        "array_join(key_columns, ',') AS key_columns",
        "size(key_columns) AS key_size",
        "found_in",
    )


def table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's schema as a single line, for comparing tables across servers."""
    return metadata.get_table_schemas(_read_column_catalog(spark, data_dir)).selectExpr(
        *TABLE_ID_COLUMNS,
        "size(columns) AS column_count",
        "array_join(transform(columns, item -> concat(item.name, ' ', item.declared_type)), '; ') AS column_list",
    )


def split_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the split column that the snapshot job would choose for each source table, and why.

    Tables with no suitable column are omitted; they are read over a single connection.
    """
    return metadata.choose_split_columns(_read_column_catalog(spark, data_dir))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a unified data dictionary for MySQL and SQL Server sources, with one row per column."""
    return metadata.build_data_dictionary(
        _read_column_catalog(spark, data_dir),
        read_dataset(spark, data_dir, "key_usage"),
    )


def map_source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source column to a Spark type, falling back to string when there is no lossless mapping."""
    typed_df = metadata.with_lake_types(_read_column_catalog(spark, data_dir))
    return typed_df.select(
        *TABLE_ID_COLUMNS, "ordinal_position", "column_name", "spark_type"
    )


def bronze_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tables on the same server whose names differ only in case and would map to the same bronze table."""
    return metadata.find_bronze_name_collisions(_read_column_catalog(spark, data_dir))


def _read_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "column_catalog")
