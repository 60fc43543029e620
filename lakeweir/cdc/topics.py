"""Transformations and checks on raw log records that don't require decoding."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.clock import time_bucket_start
from lakeweir.functions.columns import map_lookup
from lakeweir.functions.frames import frame_body, frame_schema_id
from lakeweir.ingest.source_table import SourceTable
from lakeweir.operators.merge import get_latest_per_key
from lakeweir.operators.ordered import block_id_from_number, with_previous
from lakeweir.sources.message_log import LOG_ORDER, RECORD_ID

_SKETCH_ITEMS_PER_HOT_KEY = 100


def parse_frames(records: DataFrame) -> DataFrame:
    """Add ``key_schema_id``, ``key_body``, ``value_schema_id`` and ``value_body``, which are null for unframed data."""
    columns = {}
    for part in ("key", "value"):
        schema_id = frame_schema_id(f"msg_{part}")
        columns[f"{part}_schema_id"] = schema_id
        columns[f"{part}_body"] = F.when(
            F.isnotnull(schema_id), frame_body(f"msg_{part}")
        )
    return records.withColumns(columns)


def route_topics(
    df: DataFrame, topic_prefix: str, tables: Sequence[SourceTable]
) -> DataFrame:
    """Add a ``source_table`` column derived from each row's ``topic``, or null if the topic matches no table."""
    table_by_topic = {table.topic(topic_prefix): table.name for table in tables}
    return df.withColumn("source_table", map_lookup(table_by_topic, "topic"))


def count_records(records: DataFrame, window_seconds: int) -> DataFrame:
    """Count rows, tombstones and value bytes per topic and ``produced_at`` window."""
    return records.groupBy(
        "topic", time_bucket_start("produced_at", window_seconds).alias("window_start")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(msg_value IS NULL) AS tombstones"),
        F.expr("coalesce(sum(octet_length(msg_value)), 0) AS value_bytes"),
    )


def summarize_schema_versions(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the record count and time range per topic, value schema and key schema, for framed values only."""
    schema_id_columns = ("value_schema_id", "key_schema_id")
    framed = (
        parse_frames(records)
        .where("value_schema_id IS NOT NULL")
        .select(*RECORD_ID, "produced_at", *schema_id_columns)
    )
    schema_usage = (
        framed.distinct()
        .groupBy("topic", *schema_id_columns)
        .agg(
            F.count("*").alias("records"),
            F.min("produced_at").alias("first_produced"),
            F.max("produced_at").alias("last_produced"),
        )
    )
    registered_schemas = registry.withColumnRenamed("schema_id", "value_schema_id")
    versions = registered_schemas.groupBy("value_schema_id").agg(
        F.min("version_no").alias("value_version")
    )
    return schema_usage.join(versions, "value_schema_id", "left").select(
        *schema_usage.columns, "value_version"
    )


def compact(records: DataFrame) -> DataFrame:
    """Keep the latest record per key in each partition, dropping keys whose latest record is a tombstone."""
    keyed = records.where("msg_key IS NOT NULL")
    return get_latest_per_key(
        keyed, ["topic", "partition_no", "msg_key"], ["offset_no"]
    ).where("msg_value IS NOT NULL")


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """List the missing offset ranges between consecutive records in each partition."""
    gaps = with_previous(
        records.select(*RECORD_ID, "produced_at").distinct(),
        keys=["topic", "partition_no"],
        order=["offset_no"],
        block=block_id_from_number("offset_no"),
        columns=["offset_no", "produced_at"],
        where=F.expr("offset_no - 1 > previous.offset_no"),
    )
    return gaps.selectExpr(
        "topic",
        "partition_no",
        "previous.offset_no + 1 AS first_missing",
        "offset_no - 1 AS last_missing",
        "offset_no - 1 - previous.offset_no AS missing_count",
        "previous.produced_at AS produced_before",
        "produced_at AS produced_after",
    )


def check_key_ordering(records: DataFrame) -> DataFrame:
    """Check per topic that each key's records are ordered by offset, which every merge relies on.

    A key counts as moved if it appears in multiple partitions, such as after the partition count is increased.
    A moved key is misordered if its last record in log order, which a merge keeps, is not the most recently produced.
    """
    key_stats = (
        records.where("msg_key IS NOT NULL")
        .groupBy("topic", "msg_key")
        .agg(
            F.expr("min(partition_no) < max(partition_no) AS moved"),
            (
                F.max_by("produced_at", F.struct(*LOG_ORDER)) < F.max("produced_at")
            ).alias("overtaken"),
        )
    )
    return key_stats.groupBy("topic").agg(
        F.expr("count(*) AS key_count"),
        F.expr("count_if(moved) AS moved_keys"),
        F.expr("count_if(moved AND overtaken) AS misordered_keys"),
    )


def find_hot_keys(records: DataFrame, min_fraction: float) -> DataFrame:
    """Find the keys that account for at least ``min_fraction`` of their topic's ``keyed_rows``, in one pass.

    Only a frequent-items sketch per topic is shuffled. It never underestimates, so no hot key is missed,
    and it overestimates by less than 2% of the threshold.
    """
    top_k = 2 * math.ceil(1 / min_fraction)
    topic_stats = (
        records.where("msg_key IS NOT NULL")
        .groupBy("topic")
        .agg(
            F.expr(
                f"approx_top_k(hex(msg_key), {top_k}, {_SKETCH_ITEMS_PER_HOT_KEY * top_k}) AS leaders"
            ),
            F.count("*").alias("keyed_rows"),
        )
    )
    top_keys = topic_stats.selectExpr(
        "topic", "inline(leaders) AS (key_hex, estimated_rows)", "keyed_rows"
    )
    hot_keys = top_keys.where(
        F.col("estimated_rows")
        >= F.col("keyed_rows") * F.lit(Decimal(str(min_fraction)))
    )
    return hot_keys.withColumn("key_hex", F.lower("key_hex"))
