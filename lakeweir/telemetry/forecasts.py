"""Per-series models: linear time-to-limit forecasts and robust spike detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.clock import SECONDS_PER_HOUR, seconds_between
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.quantiles import exact_median
from lakeweir.sources.scratch import materialize, save
from lakeweir.telemetry.alerts import Condition, observations
from lakeweir.telemetry.series import TARGET, points

# Hourly growth below this threshold is treated as rounding noise and produces no forecast.
FLAT_SLOPE_THRESHOLD = 1e-6


def forecast_time_to_limit(readings: DataFrame, condition: Condition) -> DataFrame:
    """Fit a least-squares line to each target's level and estimate ``hours_to_limit`` from its last observation.

    Time is measured relative to that observation, so the intercept is the ``fitted_level`` at that time and
    no precision is lost to large epoch values. Targets with fewer than two observations are excluded.
    """
    levels = materialize(
        observations(readings, [condition]).select(*TARGET, "scraped_at", "level")
    )
    latest = levels.groupBy(*TARGET).agg(F.max("scraped_at").alias("last_observed"))
    offset_hours = seconds_between("last_observed", "scraped_at") / SECONDS_PER_HOUR
    trends = (
        lookup_join(levels, latest, TARGET)
        .groupBy(*TARGET)
        .agg(
            F.count("*").alias("observations"),
            F.max("last_observed").alias("last_observed"),
            F.regr_slope("level", offset_hours).alias("slope_per_hour"),
            F.regr_intercept("level", offset_hours).alias("fitted_level"),
        )
    )
    headroom = condition.limit - F.col("fitted_level")
    slope = F.col("slope_per_hour")
    hours_to_limit = F.when(headroom <= 0, 0.0).when(
        slope > FLAT_SLOPE_THRESHOLD, headroom / slope
    )
    return trends.where("observations >= 2").withColumn(
        "hours_to_limit", hours_to_limit
    )


def detect_spikes(
    readings: DataFrame,
    attribute: str,
    training_cutoff: datetime,
    min_score: float = 6,
    min_points: int = 5,
    min_spread: float = 1,
) -> DataFrame:
    """Return the points at or after ``training_cutoff`` that are far above their series' historical baseline.

    ``baseline`` is the median of the earlier points and ``spread`` is their median absolute deviation (MAD),
    so both are robust to past spikes. ``score`` is ``(value - baseline) / spread``.
    """
    series = materialize(points(readings, attribute).drop("attribute_name"))
    history = series.where(F.col("scraped_at") < training_cutoff)
    medians = exact_median(history, TARGET, "value").where(
        F.col("value_count") >= min_points
    )
    baselines = save(medians.selectExpr(*TARGET, "median AS baseline"))
    deviations = lookup_join(history, baselines, TARGET).withColumn(
        "distance", F.expr("abs(value - baseline)")
    )
    spread = F.greatest("median", F.lit(float(min_spread))).alias("spread")
    models = exact_median(deviations, [*TARGET, "baseline"], "distance").select(
        *TARGET, "baseline", spread
    )
    candidates = lookup_join(
        series.where(F.col("scraped_at") >= training_cutoff), models, TARGET
    )
    return candidates.withColumn("score", F.expr("(value - baseline) / spread")).where(
        F.col("score") > min_score
    )
