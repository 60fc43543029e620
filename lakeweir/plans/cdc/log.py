"""Jobs and reports for the raw message log and its schema registry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeweir.cdc import schemas, topics
from lakeweir.plans import store, workspace
from lakeweir.sources.datasets import dataset_path, read_dataset, stream_dataset
from lakeweir.sources.log_archive import DATE_PARTS, archive_logs, read_log_range
from lakeweir.sources.message_log import FileLog
from lakeweir.sources.scratch import new_folder
from lakeweir.streaming import progress
from lakeweir.streaming import topics as topic_streams
from lakeweir.streaming.runner import run_writer

CONFIGURED_TABLES = (store.SINGLE_KEY_LOAD.table, store.COMPOSITE_KEY_LOAD.table)
MIRRORED_TOPICS = "json.*"
ARCHIVE_DAYS = (date(2025, 12, 31), date(2026, 1, 1))
HOT_KEY_THRESHOLD = 0.02


def mirror_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the topics whose names begin with ``json`` to a second log, and return the replica.

    Nothing is decoded or deduplicated, so the replica has exactly the source's records.
    """
    source_log = FileLog(dataset_path(data_dir, "change_records"))
    replica_log = FileLog(new_folder(spark, "mirror"))
    topic_streams.mirror_topics(
        spark, source_log, replica_log, MIRRORED_TOPICS, new_folder(spark, "checkpoint")
    )
    return replica_log.read(spark)


def topic_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and aggregate traffic metrics per topic and five-minute window.

    ``source_table`` is null for topics that don't map to a configured table.
    """
    lake = workspace.new_lake(spark)
    counter = topic_streams.TopicCounter(lake)
    workspace.run_stream_to_completion(
        lake, data_dir, "change_records", counter.apply_batch
    )
    routed_df = topics.route_topics(
        counter.counts(), store.AVRO_PREFIX, CONFIGURED_TABLES
    )
    return routed_df.select(
        "topic",
        "window_start",
        "source_table",
        "row_count",
        "tombstones",
        "value_bytes",
    )


def cdc_stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the log with a query listener and return one summary row each for start, progress and termination."""
    query_name = "cdc_progress"
    events_dir = new_folder(spark, "events")
    writer = stream_dataset(spark, data_dir, "change_records").writeStream.format(
        "noop"
    )
    with progress.record_events(spark, query_name, events_dir):
        run_writer(spark, writer, new_folder(spark, "checkpoint"), name=query_name)
    return progress.summarize_events(
        progress.read_events(spark, events_dir).where("event_kind <> 'idle'")
    )


def compact_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the log, keeping the latest record per key unless it is a tombstone."""
    return workspace.stored(
        topics.compact(_read_change_records(spark, data_dir)), "cdc.compacted_log"
    )


def partitioned_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log partitioned by topic and day, then read two days of one topic with partition pruning."""
    records_df = _read_change_records(spark, data_dir)
    archive_dir = new_folder(spark, "archive")
    archive_logs(records_df, archive_dir, "topic", "produced_at")
    topic = store.SINGLE_KEY_LOAD.table.topic(store.AVRO_PREFIX)
    date_range_df = read_log_range(
        spark, archive_dir, topic, records_df.drop("topic").schema, *ARCHIVE_DAYS
    )
    return date_range_df.selectExpr(
        *DATE_PARTS,
        "partition_no",
        "offset_no",
        "produced_at",
        "length(msg_value) AS value_bytes",
    )


def route_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route records to their configured tables and extract schema ids and Avro payloads for downstream consumers."""
    routed_df = topics.route_topics(
        _read_change_records(spark, data_dir), store.AVRO_PREFIX, CONFIGURED_TABLES
    )
    return topics.parse_frames(routed_df.where("source_table IS NOT NULL")).select(
        "source_table",
        "partition_no",
        "offset_no",
        "key_schema_id",
        "key_body",
        "value_schema_id",
        "value_body",
    )


def schema_versions_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each combination of key and value schema was in use on each topic.

    A null ``value_version`` means the schema id is missing from the registry.
    """
    return topics.summarize_schema_versions(
        _read_change_records(spark, data_dir),
        read_dataset(spark, data_dir, "schema_registry"),
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps in each partition, which the CDC job would silently skip."""
    return topics.find_offset_gaps(_read_change_records(spark, data_dir))


def topic_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys per topic that span multiple partitions, where offsets cannot identify the latest change."""
    return topics.check_key_ordering(_read_change_records(spark, data_dir))


def topic_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hot keys that account for at least 2% of their topic and cause partition skew."""
    return topics.find_hot_keys(
        _read_change_records(spark, data_dir), HOT_KEY_THRESHOLD
    )


def registry_logical_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the registry into one row per schema and row field, with the field's wire encoding."""
    return schemas.list_logical_types(read_dataset(spark, data_dir, "schema_registry"))


def registry_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the added columns, dropped columns and type changes for each schema version in the registry."""
    return schemas.detect_schema_changes(
        read_dataset(spark, data_dir, "schema_registry")
    )


def _read_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "change_records")
