"""Track severity transitions in a stream of readings: one row when an alert fires, changes severity or resolves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.clock import epoch_hour
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.ordered import with_previous
from lakeweir.operators.projection import union_all
from lakeweir.sources.lake import Lake
from lakeweir.sources.scratch import save
from lakeweir.sources.table import DELETED, POSITION, partition_by_day
from lakeweir.streaming.runner import cached
from lakeweir.telemetry.alerts import NORMAL, RPC_QUEUE_THRESHOLDS, Condition, severity
from lakeweir.telemetry.series import TARGET, points

_SERIES_KEYS = (*TARGET, "attribute_name")
_POINT_KEYS = (*_SERIES_KEYS, "scraped_at")


class AlertWatcher:
    """Records the points at which a series' severity differs from that of the previous point.

    Late readings are ordered by event time, which can add or retract a transition. The points are therefore
    stored too, and each batch re-evaluates its time range, up to the first stored point after it.
    """

    def __init__(
        self, lake: Lake, thresholds: Sequence[Condition] = RPC_QUEUE_THRESHOLDS
    ) -> None:
        self.thresholds = thresholds
        self.transitions = lake.table("telemetry.alert_transitions")
        self._points = lake.table("telemetry.alert_points")

    def apply_batch(self, readings_df: DataFrame, batch_name: str) -> None:
        """Update the transitions affected by a batch, then upsert its points. Both steps are idempotent."""
        with cached(
            points(readings_df, *{threshold.attribute for threshold in self.thresholds})
        ) as batch_df:
            self.transitions.merge(
                self._revisions(self._with_surroundings(batch_df)),
                _POINT_KEYS,
                partition_by_day("scraped_at"),
            )
            self._points.merge(
                batch_df.withColumn(POSITION, F.col("value")),
                _POINT_KEYS,
                partition_by_day("scraped_at"),
            )

    def _with_surroundings(self, batch_df: DataFrame) -> DataFrame:
        """Add each series' stored points within the batch's time range, plus the nearest point on each side.

        All are flagged ``open`` for re-evaluation except the preceding point, which only supplies the previous
        severity. The series' last transition has that same severity, so points older than the batch needn't be read.
        """
        if not self._points.exists():
            return batch_df.withColumn("open", F.lit(True))
        bounds_df = batch_df.groupBy(*_SERIES_KEYS).agg(
            F.min("scraped_at").alias("first"), F.max("scraped_at").alias("last")
        )
        bounds = save(bounds_df, earliest=F.min(F.unix_micros("first")))
        recent_df = self._points.read().where(
            F.col("scraped_at") >= F.timestamp_micros(F.lit(bounds.totals["earliest"]))
        )
        combined_df = union_all(
            [batch_df, recent_df, self.transitions.read().select(*_POINT_KEYS, "value")]
        )
        candidates_df = lookup_join(combined_df, bounds, _SERIES_KEYS).selectExpr(
            *_POINT_KEYS,
            "value",
            "scraped_at >= first AS open",
            "IF(scraped_at BETWEEN first AND last, scraped_at, NULL) AS slot",
            "-abs(unix_micros(scraped_at) - unix_micros(first)) AS nearness",
        )
        # The slot is null outside the time range, so each side forms one group that reduces to its nearest point.
        nearest_point = F.max(F.struct("nearness", "value", "scraped_at")).alias(
            "point"
        )
        nearest_df = candidates_df.groupBy(*_SERIES_KEYS, "open", "slot").agg(
            nearest_point
        )
        return nearest_df.select(
            *_SERIES_KEYS, "point.scraped_at", "point.value", "open"
        )

    def _revisions(self, points_df: DataFrame) -> DataFrame:
        severity_df = points_df.withColumn("severity", severity(self.thresholds))
        lagged_df = with_previous(
            severity_df,
            _SERIES_KEYS,
            ["scraped_at"],
            epoch_hour("scraped_at"),
            ["severity"],
            F.col("open"),
        )
        previous_severity = F.coalesce("previous.severity", F.lit(NORMAL))
        changes_df = lagged_df.select(
            *_POINT_KEYS,
            previous_severity.alias("previous_severity"),
            "severity",
            "value",
            (previous_severity == F.col("severity")).alias(DELETED),
        )
        if not self.transitions.exists():
            return changes_df.where(f"NOT {DELETED}")
        existing_df = self.transitions.read().selectExpr(
            *_POINT_KEYS, "true AS standing"
        )
        return (
            changes_df.join(existing_df, list(_POINT_KEYS), "left")
            .where(f"NOT {DELETED} OR standing")
            .drop("standing")
        )
