"""Health reports from JMX bean readings: topic throughput, missed scrapes and series cardinality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.clock import epoch_hour, seconds_between
from lakeweir.operators.ordered import with_previous
from lakeweir.telemetry.series import SCRAPE_SECONDS, finite_readings, step_increases

TOPIC_MESSAGES_BEAN = (
    "kafka.server:type=BrokerTopicMetrics,name=MessagesInPerSec,topic="
)
# HyperLogLog with 2**15 registers has a relative error of about 0.6%.
_SKETCH_BITS = 15


def compute_topic_throughput(
    readings: DataFrame, window_seconds: int = 300
) -> DataFrame:
    """Sum broker message counter increases per cluster, topic and window, handling counter resets on restart."""
    counters = finite_readings(readings, "Count").where(
        F.col("bean").startswith(TOPIC_MESSAGES_BEAN)
    )
    topic_counters = counters.withColumn(
        "topic", F.substr("bean", F.lit(len(TOPIC_MESSAGES_BEAN) + 1))
    ).where("cluster_name IS NOT NULL AND topic <> '' AND NOT contains(topic, ',')")
    series_keys = ["cluster_name", "instance_name", "topic"]
    counts = topic_counters.groupBy(*series_keys, "scraped_at").agg(
        F.max("number_value").alias("value")
    )
    window_totals = (
        step_increases(counts, series_keys, "scraped_at", window_seconds)
        .where("increase IS NOT NULL")
        .groupBy("cluster_name", "topic", F.col("step_start").alias("window_start"))
        .agg(
            F.sum("increase").alias("messages"),
            F.count("instance_name").alias("brokers"),
        )
    )
    return window_totals.withColumn(
        "messages_per_second", F.col("messages") / window_seconds
    )


def find_scrape_gaps(
    readings: DataFrame, interval_seconds: float = SCRAPE_SECONDS
) -> DataFrame:
    """Find gaps of at least 1.5 scrape intervals between consecutive scrapes of an instance."""
    gap_seconds = seconds_between("previous.scraped_at", "scraped_at")
    gaps = with_previous(
        readings.select("instance_name", "scraped_at").distinct(),
        keys=["instance_name"],
        order=["scraped_at"],
        block=epoch_hour("scraped_at"),
        columns=["scraped_at"],
        where=gap_seconds >= 1.5 * interval_seconds,
    )
    return gaps.select(
        "instance_name",
        F.col("previous.scraped_at").alias("last_before"),
        F.col("scraped_at").alias("first_after"),
        gap_seconds.alias("gap_seconds"),
        (F.floor(gap_seconds / interval_seconds + 0.5) - 1).alias("missed_scrapes"),
    )


def estimate_series_cardinality(readings: DataFrame) -> DataFrame:
    """Estimate distinct series and instances per scrape job and bean domain; only fixed-size sketches are shuffled."""

    def estimate_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        )

    return readings.groupBy(
        "job_name", F.substring_index("bean", ":", 1).alias("bean_domain")
    ).agg(
        F.count("*").alias("readings"),
        estimate_distinct("instance_name", "bean", "attribute_name").alias(
            "series_estimate"
        ),
        estimate_distinct("instance_name").alias("instances_estimate"),
    )
