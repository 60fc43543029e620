"""Streaming jobs on raw log records: topic mirroring and traffic counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.cdc.topics import count_records
from lakeweir.sources.lake import Lake
from lakeweir.sources.message_log import MessageLog
from lakeweir.streaming.runner import run_writer

COUNT_WINDOW_SECONDS = 300


def mirror_topics(
    spark: SparkSession,
    source: MessageLog,
    destination: MessageLog,
    pattern: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Mirror topics whose names fully match ``pattern``, preserving names and bytes, without a shuffle."""
    run_writer(
        spark,
        destination.writer(source.subscribe_pattern(spark, pattern)),
        checkpoint,
        interval,
    )


class TopicCounter:
    """Counts records per topic and time window, including late-arriving records.

    A watermark would drop late records, and without one Spark's state would grow unbounded. Instead, each
    micro-batch writes its own partial counts, which are summed on read.
    """

    def __init__(self, lake: Lake, window_seconds: int = COUNT_WINDOW_SECONDS) -> None:
        self.window_seconds = window_seconds
        self._counts = lake.table("cdc.topic_counts")

    def apply_batch(self, records: DataFrame, batch_name: str) -> None:
        """Upsert a batch's counts into a dedicated partition, so a replay overwrites them."""
        batch_counts = count_records(records, self.window_seconds).withColumn(
            "batch_name", F.lit(batch_name)
        )
        self._counts.merge(
            batch_counts,
            ["topic", "window_start", "batch_name"],
            F.xxhash64("batch_name"),
        )

    def counts(self) -> DataFrame:
        """Return the counts per topic and window, summed over all processed batches."""
        totals = [
            F.sum(name).alias(name)
            for name in ("row_count", "tombstones", "value_bytes")
        ]
        return self._counts.read().groupBy("topic", "window_start").agg(*totals)
