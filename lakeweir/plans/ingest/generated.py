"""Synthetic test data for the ``store`` tables, sized to match the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.operators import ranking
from lakeweir.operators.projection import union_all
from lakeweir.plans import store, workspace
from lakeweir.synthetic import tables
from lakeweir.synthetic.values import ColumnSpec, build_column_specs
from lakeweir.synthetic.workload import write_workload

SEED = 42
SAMPLE_SIZE = 50
CHANGED_COLUMNS = (
    ColumnSpec("id", "bigint", "bigint", is_key=True),
    ColumnSpec("integer1", "int", "int"),
    ColumnSpec("varchar36", "varchar", "string", length=36),
)


def generate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a table with the single-key table's schema and row count, for tests that must not use real data.

    Types, lengths and nullability come from the column catalog. Values are determined by the seed.
    """
    specs = build_column_specs(
        store.open_source(spark, data_dir).columns([store.SINGLE_KEY_LOAD.table]),
        store.SINGLE_KEY_LOAD.keys,
    )
    row_count = store.read_snapshot(spark, data_dir, store.SINGLE_KEY_LOAD).count()
    return workspace.stored(
        tables.generate_table(spark, specs, row_count, SEED), "generated.rows"
    )


def generate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a change log for the single-key table, roughly matching its row count, to load test the CDC job.

    When replayed in ``seq`` order, inserts never reuse an id, and updates and deletes always match an existing row.
    """
    snapshot_df = store.read_snapshot(spark, data_dir, store.SINGLE_KEY_LOAD)
    return workspace.stored(
        tables.generate_changes(
            snapshot_df, CHANGED_COLUMNS, snapshot_df.count(), SEED
        ),
        "generated.changes",
    )


def generate_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write full-row change logs for the single-key, composite-key and keyless tables."""
    loads = [store.SINGLE_KEY_LOAD, store.COMPOSITE_KEY_LOAD, store.KEYLESS_LOAD]
    logs = write_workload(
        store.open_source(spark, data_dir), workspace.new_lake(spark), loads, SEED
    )
    name_columns = [F.lit(load.table.table).alias("table_name") for load in loads]
    return union_all(
        log.read().select(name_column, "*")
        for name_column, log in zip(name_columns, logs, strict=True)
    )


def sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 50 composite keys for spot checks."""
    snapshot_df = store.read_snapshot(spark, data_dir, store.COMPOSITE_KEY_LOAD)
    return ranking.sample_keys(
        snapshot_df, store.COMPOSITE_KEY_LOAD.keys, SAMPLE_SIZE, SEED
    )
