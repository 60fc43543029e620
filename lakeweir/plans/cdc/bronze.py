"""Plans that apply the CDC log to bronze tables in batch or streaming mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.cdc.apply import merge_changes
from lakeweir.cdc.envelope import ChangeFeed, only_changes
from lakeweir.ingest.bronze import get_key_columns, get_source_schema
from lakeweir.ingest.snapshot import TableLoad
from lakeweir.operators.projection import union_all
from lakeweir.plans import store, workspace
from lakeweir.session import run_concurrently
from lakeweir.sources.datasets import dataset_path, read_dataset
from lakeweir.sources.message_log import FileLog
from lakeweir.streaming.changes import ChangeJob


def cdc_apply_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the single-key table's entire CDC topic in one commit and return the bronze table.

    Only the latest change per id in log order is applied, regardless of schema version.
    """
    return _snapshot_then_merge(spark, data_dir, store.SINGLE_KEY_LOAD)


def snapshot_then_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the composite-key table, merge its CDC topic, and return the bronze table.

    The merge uses the stored table's schema and key, so a date key column matches regardless of its encoding.
    """
    return _snapshot_then_merge(spark, data_dir, store.COMPOSITE_KEY_LOAD)


def cdc_stream_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming CDC job on the Avro topics of both keyed tables until the log is fully consumed.

    Returns the union of both bronze tables, identified by ``target``. Invalid messages go to the lake's reject table.
    """
    lake = workspace.new_lake(spark)
    loads = [store.SINGLE_KEY_LOAD, store.COMPOSITE_KEY_LOAD]
    tables = run_concurrently(
        spark, lambda load: store.load_bronze(lake, data_dir, load), loads
    )
    settings = store.build_backfill_settings(lake, store.AVRO_PREFIX, loads)
    ChangeJob(lake, store.avro_format(spark, data_dir), settings).run(
        _open_change_log(data_dir)
    )
    return union_all(
        table.read().select(F.lit(load.table.table.lower()).alias("target"), "*")
        for load, table in zip(loads, tables, strict=True)
    )


def cdc_json_stream_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming CDC job on the JSON topic, whose target table has no snapshot and is created empty."""
    lake = workspace.new_lake(spark)
    settings = store.build_backfill_settings(
        lake, store.JSON_PREFIX, [store.UPPERCASE_LOAD]
    )
    ChangeJob(lake, store.JSON_FORMAT, settings).run(_open_change_log(data_dir))
    return lake.table(store.UPPERCASE_LOAD.table.bronze_name).read()


def _snapshot_then_merge(
    spark: SparkSession, data_dir: str, load: TableLoad
) -> DataFrame:
    lake = workspace.new_lake(spark)
    store.load_bronze(lake, data_dir, load)
    table = lake.table(load.table.bronze_name)
    topic = load.table.topic(store.AVRO_PREFIX)
    feed = ChangeFeed(
        topic, get_key_columns(table), get_source_schema(table), store.SOURCE_ZONE
    )
    [envelopes_df] = store.avro_format(spark, data_dir).decode(
        read_dataset(spark, data_dir, "change_records"), [feed]
    )
    merge_changes(table, only_changes(envelopes_df), feed)
    return table.read()


def _open_change_log(data_dir: str) -> FileLog:
    return FileLog(dataset_path(data_dir, "change_records"))
