"""Parquet log archive, partitioned as ``<table>/year=/month=/day=``."""

from __future__ import annotations

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lakeweir.functions.clock import utc_date
from lakeweir.session import run_concurrently
from lakeweir.sources.files import SharedPath, escape_glob
from lakeweir.sources.scratch import create_literal_df, new_folder

DATE_PARTS = ("year", "month", "day")
TABLES_AT_ONCE = 8


def archive_logs(
    logs: DataFrame, root: str, table_column: str, time_column: str
) -> None:
    """Append logs to the archive, partitioned by table and the UTC date of ``time_column``.

    A single shuffle clusters rows by table and day and splits skewed partitions, so the file count doesn't depend on
    input order. Spark would name the top-level directories ``<column>=<table>``, so the output is staged in scratch
    space first, and the executors then write each table to its own directory.
    """
    spark = logs.sparkSession
    day = utc_date(time_column)
    dated_logs = logs.withColumns(
        {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}
    )
    staging_dir = SharedPath(spark, new_folder(spark, "archive"))
    schema = dated_logs.drop(table_column).schema
    dated_logs.hint("rebalance", table_column, *DATE_PARTS).write.partitionBy(
        table_column
    ).parquet(str(staging_dir))

    def append_to_archive(table_dir: SharedPath) -> None:
        rows = spark.read.schema(schema).parquet(escape_glob(str(table_dir)))
        rows.write.partitionBy(*DATE_PARTS).mode("append").parquet(
            f"{root}/{table_dir.name.partition('=')[2]}"
        )

    table_dirs = [
        child
        for child in staging_dir.children()
        if child.name.startswith(f"{table_column}=")
    ]
    run_concurrently(spark, append_to_archive, table_dirs, TABLES_AT_ONCE)
    staging_dir.remove()


def read_log_range(
    spark: SparkSession,
    root: str,
    table: str,
    schema: StructType,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Read a table's logs for an inclusive date range, adding the ``year``, ``month`` and ``day`` partition columns.

    Partition pruning and the explicit ``schema`` ensure that no files from other tables or dates are opened.
    """
    partitioned_schema = StructType(
        [*schema, *[StructField(part, IntegerType()) for part in DATE_PARTS]]
    )
    table_dirs = [
        child
        for child in SharedPath(spark, root).children()
        if unquote(child.name) == table
    ]
    if not table_dirs:
        return create_literal_df(spark, [], partitioned_schema)
    rows = spark.read.schema(partitioned_schema).parquet(
        escape_glob(str(table_dirs[0]))
    )
    return rows.where(F.make_date(*DATE_PARTS).between(start_date, end_date))
