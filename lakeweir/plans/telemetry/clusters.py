"""Metric samples and reports from YARN ResourceManager polls and scheduler job runs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lakeweir.plans import workspace
from lakeweir.sources.datasets import read_dataset
from lakeweir.streaming.yarn import AppTracker, YarnExporter
from lakeweir.telemetry import runs, yarn

WATCHED_APPS = ("notebook", "sql_gateway", "store_changes_to_bronze")
DURATION_TRAINING_CUTOFF = datetime(2026, 1, 2, tzinfo=UTC)


def yarn_cluster_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a constant gauge per poll, labelled with the cluster's state and software versions."""
    return yarn.info_samples(_read_yarn_responses(spark, data_dir))


def yarn_cluster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's application, memory, core, container and node metrics as named samples."""
    return yarn.metric_samples(_read_yarn_responses(spark, data_dir))


def yarn_running_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a constant gauge per poll and running application, labelled with the application's details."""
    return yarn.running_app_samples(_read_yarn_responses(spark, data_dir))


def yarn_running_apps_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the running instances of each monitored application, for every poll with at least one."""
    return yarn.running_apps_by_name(
        _read_yarn_responses(spark, data_dir), WATCHED_APPS
    )


def yarn_apps_by_start_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each started application with its reporting day and latest polled state.

    Reporting days begin at 23:55 UTC.
    """
    return yarn.apps_by_start_day(_read_yarn_responses(spark, data_dir))


def yarn_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily memory utilization, queueing and unhealthy nodes per cluster, for capacity planning."""
    return yarn.daily_utilization(_read_yarn_responses(spark, data_dir))


def yarn_export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the YARN exporter over all polls and return the sample and invalid response counts per scrape."""
    lake = workspace.new_lake(spark)
    exporter = YarnExporter(lake)
    workspace.run_stream_to_completion(
        lake, data_dir, "yarn_responses", exporter.apply_batch
    )
    return exporter.scrape_report()


def yarn_app_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application tracker over all polls and return its state table, with one row per application."""
    lake = workspace.new_lake(spark)
    tracker = AppTracker(lake)
    workspace.run_stream_to_completion(
        lake, data_dir, "yarn_responses", tracker.apply_batch
    )
    return tracker.applications()


def failed_run_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the log links for each failed run, for use in failure notifications."""
    return runs.get_failed_run_links(
        read_dataset(spark, data_dir, "job_runs"), _read_yarn_responses(spark, data_dir)
    )


def failed_run_cluster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failed run to its cluster's most recent load reading, to help diagnose resource shortages."""
    return runs.get_failed_run_cluster_load(
        read_dataset(spark, data_dir, "job_runs"), _read_yarn_responses(spark, data_dir)
    )


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for runs since 2 January, using a model trained on earlier runs.

    Runs that take far longer than predicted should be investigated.
    """
    return runs.predict_durations(
        read_dataset(spark, data_dir, "job_runs"), DURATION_TRAINING_CUTOFF
    )


def _read_yarn_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "yarn_responses")
