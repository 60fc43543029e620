"""Enrichment of scheduler runs with cluster telemetry, and run duration prediction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.clock import seconds_between
from lakeweir.functions.names import split_table_list
from lakeweir.operators.asof import asof_join
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.merge import get_latest_per_key
from lakeweir.sources.scratch import save
from lakeweir.telemetry.yarn import SCRAPE, app_lists, cluster_loads

# Weight of the prior (the mean across all jobs), expressed as an equivalent number of runs.
_PRIOR_RUNS = 0.1
# Shrinks the size coefficient towards zero when a job's runs vary little in size.
_RIDGE_PENALTY = 1.0


def get_failed_run_links(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Look up each failed run's tracking URL for the failure notification, matching application name to job name.

    Only the cluster's first application list after the failure is searched, as a later one may show a
    retry. The ``status`` is ``found``, ``not_found``, or ``no_response`` if there is no such list.
    """
    entries = app_lists(responses).selectExpr(
        *SCRAPE, "posexplode_outer(apps) AS (place, app)"
    )
    apps = entries.selectExpr(
        *SCRAPE, "place", "app.app_name AS dag_id", "app.app_id", "app.tracking_url"
    )
    first_entries = save(
        get_latest_per_key(apps, [*SCRAPE, "dag_id"], [-F.col("place")])
    )
    failures = _filter_failed_runs(runs).select(
        "run_id", "dag_id", "task_id", "cluster_name", "ended_at"
    )
    polls = first_entries.rows.select(*SCRAPE)
    failures_with_poll = asof_join(
        failures, polls, ["cluster_name"], "ended_at", "scraped_at", "forward"
    )
    return lookup_join(
        failures_with_poll, first_entries, [*SCRAPE, "dag_id"], "left"
    ).selectExpr(
        "run_id",
        "dag_id",
        "task_id",
        """CASE WHEN scraped_at IS NULL THEN 'no_response' WHEN place IS NULL THEN 'not_found'
                ELSE 'found' END AS status""",
        "scraped_at AS looked_up_at",
        "app_id",
        "tracking_url",
    )


def get_failed_run_cluster_load(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the last known cluster load at each run's failure, to distinguish resource shortages from job errors."""
    loads = cluster_loads(responses).selectExpr(
        "cluster_name",
        "scraped_at AS measured_at",
        "availableMB AS available_mb",
        "containersPending AS containers_pending",
        "appsRunning AS apps_running",
        "unhealthyNodes AS unhealthy_nodes",
    )
    failures = _filter_failed_runs(runs).select(
        "run_id", "dag_id", "cluster_name", "ended_at"
    )
    failures_with_load = asof_join(
        failures, loads, ["cluster_name"], "ended_at", "measured_at", "backward"
    )
    return failures_with_load.drop("cluster_name", "ended_at")


def predict_durations(runs: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Train on successful runs that ended before ``training_cutoff`` and predict durations for runs started since.

    Log duration is modelled as a per-job intercept plus a shared slope on log table count, with the slope
    estimated within jobs. Predictions for jobs with few runs shrink towards the mean across all jobs, and
    unseen jobs use that prior alone. The fit needs only per-job sums, so it takes a single aggregation.
    """
    duration_seconds = seconds_between("started_at", "ended_at")
    table_count = F.array_size(split_table_list("table_list"))
    features = runs.withColumns(
        {
            "actual_seconds": F.when(
                (F.col("run_state") == "success") & (duration_seconds > 0),
                duration_seconds,
            ),
            "log_size": F.when(table_count > 0, F.log1p(table_count)),
        }
    )
    training_runs = features.where(
        F.isnotnull("actual_seconds") & (F.col("ended_at") < training_cutoff)
    )
    job_stats = save(
        _compute_job_moments(
            training_runs.withColumn("log_time", F.log("actual_seconds"))
        ),
        mean_time=_exact_mean("mean_time"),
        mean_size=_exact_mean("mean_size"),
        covariation=_exact_sum("covariation"),
        variation=_exact_sum("variation"),
    )
    global_stats = job_stats.totals
    slope = (global_stats["covariation"] or 0.0) / (
        (global_stats["variation"] or 0.0) + _RIDGE_PENALTY
    )

    def predict_log_duration(mean_time: Column, mean_size: Column) -> Column:
        return mean_time + slope * F.zeroifnull(
            F.coalesce("log_size", "mean_size") - mean_size
        )

    prior = predict_log_duration(
        F.lit(global_stats["mean_time"]).cast("double"),
        F.lit(global_stats["mean_size"]).cast("double"),
    )
    job_estimate = predict_log_duration(F.col("mean_time"), F.col("mean_size"))
    smoothed_estimate = (F.col("runs") * job_estimate + _PRIOR_RUNS * prior) / (
        F.col("runs") + _PRIOR_RUNS
    )
    output_columns = ("run_id", "dag_id", "actual_seconds")
    recent_runs = features.where(F.col("started_at") >= training_cutoff).select(
        *output_columns, "log_size"
    )
    predicted_seconds = F.exp(F.coalesce(smoothed_estimate, prior)).alias(
        "predicted_seconds"
    )
    return lookup_join(recent_runs, job_stats, ["dag_id"], "left").select(
        *output_columns, predicted_seconds
    )


def _compute_job_moments(training_runs: DataFrame) -> DataFrame:
    mean_time_with_size = _exact_mean("IF(log_size IS NULL, NULL, log_time)")
    return training_runs.groupBy("dag_id").agg(
        F.count("*").alias("runs"),
        _exact_mean("log_time").alias("mean_time"),
        _exact_mean("log_size").alias("mean_size"),
        (
            _exact_sum("log_size * log_time")
            - _exact_sum("log_size") * mean_time_with_size
        ).alias("covariation"),
        (
            _exact_sum("log_size * log_size")
            - _exact_sum("log_size") * _exact_mean("log_size")
        ).alias("variation"),
    )


def _exact_sum(expr: str) -> Column:
    """Sum as decimals for determinism, because a sum of doubles depends on task completion order."""
    return F.expr(f"CAST(sum(CAST({expr} AS DECIMAL(28, 9))) AS DOUBLE)")


def _exact_mean(expr: str) -> Column:
    return F.try_divide(_exact_sum(expr), F.expr(f"count({expr})"))


def _filter_failed_runs(runs: DataFrame) -> DataFrame:
    return runs.where("run_state = 'failed'")
