"""Common DML operations on stored tables, using the keyless export as a staging table."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.clock import utc_month
from lakeweir.operators import merge
from lakeweir.plans import store, workspace
from lakeweir.sources.catalog_table import CatalogTable
from lakeweir.sources.scratch import new_folder

STAGED_COLUMNS = ("id", "varchar36", "integer1", "decimal1", "update_timestamp")
# Deduplication keeps the latest staged row per id; the other columns are only tiebreakers.
STAGED_ORDER = ("update_timestamp", "integer1", "decimal1", "varchar36")
UPDATE_TIME = datetime(2026, 1, 3, tzinfo=UTC)


def upsert_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staging table into the single-key table and mark each row as updated, inserted or kept.

    Staged rows are deduplicated to the latest per id. Staged rows with a null id are ignored.
    """
    target_df, staged_df = [
        df.select(*STAGED_COLUMNS) for df in _read_target_and_staged(spark, data_dir)
    ]
    merged_df = merge.upsert(
        target_df,
        staged_df,
        store.SINGLE_KEY_LOAD.keys,
        STAGED_ORDER,
        outcome_column="outcome",
    )
    return workspace.stored(merged_df, store.SINGLE_KEY_LOAD.table.name)


def delete_matching_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-key table after deleting the rows whose id is in the staging table."""
    remaining_df = merge.delete_matching(
        *_read_target_and_staged(spark, data_dir), store.SINGLE_KEY_LOAD.keys
    )
    return workspace.stored(remaining_df, store.SINGLE_KEY_LOAD.table.name)


def update_matching_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-key table after incrementing ``integer1`` and setting ``update_timestamp`` for staged ids.

    ``integer1`` is widened to bigint to avoid integer overflow.
    """
    assignments = {
        "integer1": F.col("integer1").cast("bigint") + 1,
        "update_timestamp": F.lit(UPDATE_TIME),
    }
    updated_df = merge.update_matching(
        *_read_target_and_staged(spark, data_dir),
        store.SINGLE_KEY_LOAD.keys,
        assignments,
    )
    return workspace.stored(updated_df, store.SINGLE_KEY_LOAD.table.name)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches to a new catalog table, the second with a narrower id type, and read the table by name."""
    first_df, second_df = _read_target_and_staged(spark, data_dir)
    table = _new_catalog_table(spark, "appended")
    table.append(first_df.selectExpr("id", "char36 AS data"))
    table.append(second_df.selectExpr("integer1 AS id", "varchar36 AS data"))
    return table.read()


def table_overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the single-key table by creation month, then overwrite the partitions present in the staging table."""
    month = F.coalesce(utc_month("create_datetime"), F.lit("none"))
    initial_df, staged_df = [
        df.withColumn("created_month", month)
        for df in _read_target_and_staged(spark, data_dir)
    ]
    table = _new_catalog_table(spark, "by_month")
    table.create(initial_df, partition_by=["created_month"])
    table.overwrite_partitions(staged_df)
    return table.read()


def _read_target_and_staged(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return store.read_snapshot(
        spark, data_dir, store.SINGLE_KEY_LOAD
    ), store.read_snapshot(spark, data_dir, store.KEYLESS_LOAD)


def _new_catalog_table(spark: SparkSession, name: str) -> CatalogTable:
    namespace = f"lakeweir_{uuid.uuid4().hex}"
    return CatalogTable(
        spark,
        ("spark_catalog", namespace, name),
        "parquet",
        f"{new_folder(spark, 'tables')}/{name}",
    )
