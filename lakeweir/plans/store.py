"""Tables, keys and message formats of the ``store`` database that the plans ingest into the lake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeweir.cdc.avro_format import AvroFormat
from lakeweir.cdc.envelope import ChangeFeed
from lakeweir.cdc.json_format import JsonFormat
from lakeweir.functions import wire
from lakeweir.ingest.bronze import write_snapshot
from lakeweir.ingest.connectors import ExportedSource
from lakeweir.ingest.snapshot import TableLoad
from lakeweir.ingest.source_table import SourceTable
from lakeweir.sources.datasets import read_dataset
from lakeweir.sources.lake import Lake
from lakeweir.sources.registry import ExportedRegistry
from lakeweir.sources.table import Table
from lakeweir.streaming.changes import ChangeSettings, TableLayout

SERVER = "db-main"
SOURCE_ZONE = "Asia/Seoul"
SNAPSHOT_TIME = datetime(2025, 12, 29, tzinfo=UTC)
AVRO_PREFIX = "local"
JSON_PREFIX = "json"

SINGLE_KEY_LOAD = TableLoad(SourceTable("store.tb_lower"), ("id",))
COMPOSITE_KEY_LOAD = TableLoad(
    SourceTable("store.TB_COMPOSITE_KEY"), ("id", "date1", "integer1", "char36")
)
KEYLESS_LOAD = TableLoad(SourceTable("store.tb_keyless"))
UPPERCASE_LOAD = TableLoad(SourceTable("store.TB_UPPER"), ("id", "char36"))
# Maps source table names to their snapshot datasets.
EXPORTS = {
    SINGLE_KEY_LOAD.table.name: "src_single",
    COMPOSITE_KEY_LOAD.table.name: "src_composite",
    KEYLESS_LOAD.table.name: "src_keyless",
}

# All four tables share this schema.
COLUMNS = """
    id bigint, char36 string, varchar36 string, integer1 int, integer2 bigint, unsigned_int bigint, float1 double,
    double1 double, decimal1 decimal(12,8), boolean1 boolean, blob1 binary, text1 string, date1 date, time1 timestamp,
    datetime1 timestamp, create_datetime timestamp, update_timestamp timestamp"""
JSON_FORMAT = JsonFormat(
    time_encodings={
        "time1": wire.MICRO_TIME,
        "datetime1": wire.TIMESTAMP,
        "create_datetime": wire.MICRO_TIMESTAMP,
        "update_timestamp": wire.ZONED_TIMESTAMP,
    },
    upper_case_fields=True,
)


def open_source(spark: SparkSession, data_dir: str) -> ExportedSource:
    """Return a source backed by the database export in ``data_dir``."""
    return ExportedSource(spark, data_dir, SERVER, EXPORTS)


def read_snapshot(spark: SparkSession, data_dir: str, load: TableLoad) -> DataFrame:
    """Read a table's exported snapshot."""
    return open_source(spark, data_dir).read(load.table, load.split_column)


def feed(load: TableLoad, topic_prefix: str = AVRO_PREFIX) -> ChangeFeed:
    """Build the change feed definition for a table's CDC topic."""
    return ChangeFeed(
        load.table.topic(topic_prefix),
        load.keys,
        StructType.fromDDL(COLUMNS),
        SOURCE_ZONE,
    )


def avro_format(
    spark: SparkSession, data_dir: str, compare_with: Sequence[str] = ()
) -> AvroFormat:
    """Return an Avro format backed by the schema registry export in ``data_dir``."""
    return AvroFormat(
        ExportedRegistry(lambda: read_dataset(spark, data_dir, "schema_registry")),
        compare_with,
    )


def build_backfill_settings(
    lake: Lake, topic_prefix: str, loads: Sequence[TableLoad]
) -> ChangeSettings:
    """Build the CDC job settings for a backfill of the entire log."""
    return ChangeSettings(
        tables=[load.table for load in loads],
        topic_prefix=topic_prefix,
        checkpoint=lake.checkpoint("changes"),
        source_zone=SOURCE_ZONE,
        layouts={
            UPPERCASE_LOAD.table.name: TableLayout(
                StructType.fromDDL(COLUMNS), UPPERCASE_LOAD.keys
            )
        },
    )


def load_bronze(lake: Lake, data_dir: str, load: TableLoad) -> Table:
    """Load one table's snapshot into the lake, and return its bronze table."""
    table = lake.table(load.table.bronze_name)
    write_snapshot(
        table, read_snapshot(lake.spark, data_dir, load), load.keys, SNAPSHOT_TIME
    )
    return table
