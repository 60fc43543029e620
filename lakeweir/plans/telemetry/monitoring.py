"""Rates, alerts and forecasts from JMX bean readings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lakeweir.plans import workspace
from lakeweir.sources.datasets import read_dataset
from lakeweir.streaming.alerts import AlertWatcher
from lakeweir.telemetry import alerts, forecasts, health, series

RATE_WINDOW_SECONDS = 300
CONNECTION_TRAINING_CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)


def gc_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GC time rate at each reading over a trailing five-minute window, in milliseconds per second.

    A decrease in value is treated as a counter reset.
    """
    gc_time_df = series.points(_load_bean_readings(spark, data_dir), "GcTimeMillis")
    return series.sliding_rate(
        gc_time_df, series.TARGET, "scraped_at", RATE_WINDOW_SECONDS
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming messages per Kafka topic and five-minute window, across all brokers in the cluster."""
    return health.compute_topic_throughput(
        _load_bean_readings(spark, data_dir), RATE_WINDOW_SECONDS
    )


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List threshold breaches and their severity for RPC queueing, failed volumes and missing blocks."""
    return alerts.threshold_alerts(
        _load_bean_readings(spark, data_dir), alerts.THRESHOLDS
    )


def capacity_ratio_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scrapes at which a file system was more than 85% full or had less than 10% capacity remaining."""
    firing_df = alerts.condition_alerts(
        _load_bean_readings(spark, data_dir),
        [alerts.CAPACITY_USED, alerts.CAPACITY_REMAINING],
    )
    return firing_df.withColumnRenamed("level", "percentage")


def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List intervals of at least two minutes with high heap usage or under-replicated blocks.

    Both conditions are harmless when transient, so a single reading does not trigger an alert.
    """
    return alerts.sustained_alerts(
        _load_bean_readings(spark, data_dir),
        [alerts.HEAP_HIGH, alerts.UNDER_REPLICATED],
    )


def alert_transitions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert watcher on RPC queue time and return the severity transitions."""
    lake = workspace.new_lake(spark)
    watcher = AlertWatcher(lake, alerts.RPC_QUEUE_THRESHOLDS)
    workspace.run_stream_to_completion(
        lake, data_dir, "bean_readings", watcher.apply_batch
    )
    return watcher.transitions.read().drop("attribute_name")


def active_controller_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15-second windows in which a Kafka cluster didn't have exactly one active controller."""
    return alerts.active_controller_alerts(_load_bean_readings(spark, data_dir))


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scrape gaps for each monitored process, with the number of missed scrapes."""
    return health.find_scrape_gaps(_load_bean_readings(spark, data_dir))


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which scrape jobs and bean domains have the highest series cardinality, estimated with sketches."""
    return health.estimate_series_cardinality(_load_bean_readings(spark, data_dir))


def capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each file system's usage and forecast the hours until it is 85% full."""
    forecast_df = forecasts.forecast_time_to_limit(
        _load_bean_readings(spark, data_dir), alerts.CAPACITY_USED
    )
    return forecast_df.withColumnRenamed("fitted_level", "fitted_percentage")


def connection_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in open connections per RPC port since 1 January, relative to the historical baseline.

    Spikes suggest a connection leak or a job with too many executors.
    """
    return forecasts.detect_spikes(
        _load_bean_readings(spark, data_dir),
        "NumOpenConnections",
        CONNECTION_TRAINING_CUTOFF,
    )


def _load_bean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "bean_readings")
