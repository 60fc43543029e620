"""Full loads of the ``store`` tables, and statistics for planning parallel reads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.ingest import splits
from lakeweir.ingest.column_lineage import ColumnLineage
from lakeweir.ingest.snapshot import discover_loads, load_tables
from lakeweir.ingest.source_table import parse_table_list
from lakeweir.operators.projection import union_all
from lakeweir.plans import store, workspace
from lakeweir.sources.datasets import read_dataset

# Mimics raw operator input: extra whitespace, an empty entry and a table that has been dropped.
TABLE_LIST = "store.tb_lower, store.tb_gone,,store.TB_COMPOSITE_KEY ,store.tb_keyless"
SPLIT_CANDIDATES = (
    "id",
    "integer1",
    "integer2",
    "unsigned_int",
    "date1",
    "datetime1",
    "create_datetime",
    "update_timestamp",
)


def snapshot_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot job on the ``store`` table list and return its report.

    The report has one row per listed table, with its discovered key and split column. The dropped table is reported
    as failed and does not prevent the others from loading.
    """
    source = store.open_source(spark, data_dir)
    loads = discover_loads(source, parse_table_list(TABLE_LIST))
    return load_tables(
        source, workspace.new_lake(spark), loads, store.SNAPSHOT_TIME
    ).to_frame(spark)


def snapshot_load_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the composite-key table into bronze and return the result.

    Each row gets the load timestamp and a hash of its four key columns, which serves as a single-column join key.
    """
    return store.load_bronze(
        workspace.new_lake(spark), data_dir, store.COMPOSITE_KEY_LOAD
    ).read()


def snapshot_load_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyless table into bronze and return the result.

    Without a primary key, duplicate rows are preserved and there is no row key.
    """
    return store.load_bronze(
        workspace.new_lake(spark), data_dir, store.KEYLESS_LOAD
    ).read()


def snapshot_load_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both keyed tables and return the recorded column lineage.

    Each source column is ``copied`` to a column of the same name. Key columns are also ``hashed`` into the row key.
    """
    lake = workspace.new_lake(spark)
    lineage = ColumnLineage(lake, "snapshot_with_lineage")
    loads = [store.SINGLE_KEY_LOAD, store.COMPOSITE_KEY_LOAD]
    load_tables(
        store.open_source(spark, data_dir),
        lake,
        loads,
        store.SNAPSHOT_TIME,
        lineage.record,
    ).raise_for_failures()
    return lineage.read()


def split_column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the candidate split columns for partitioning parallel reads.

    Returns one row per export and column, with integer bounds and a null count. Null rows go to the first partition.
    """
    return _profile_exports(
        spark, data_dir, lambda df: splits.compute_column_bounds(df, SPLIT_CANDIDATES)
    )


def split_ranges_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 19 split points per export, giving 20 similarly sized partitions even when ids are skewed."""
    split_points_df = _profile_exports(
        spark, data_dir, lambda df: splits.compute_split_points(df, "id")
    )
    return split_points_df.withColumnsRenamed(
        {"cut_value": "cut_id", "value_count": "id_rows"}
    )


def _profile_exports(
    spark: SparkSession, data_dir: str, describe: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        describe(read_dataset(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in store.EXPORTS.values()
    )
