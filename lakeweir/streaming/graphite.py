"""Graphite exporter that converts pushed metric lines to named, labelled samples aligned to the scrape interval."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.sources.lake import Lake
from lakeweir.sources.table import POSITION, partition_by_day
from lakeweir.streaming.runner import cached
from lakeweir.telemetry.graphite import name_paths, parse_lines, valid_lines
from lakeweir.telemetry.rules import Rule
from lakeweir.telemetry.series import SCRAPE_SECONDS, align


class GraphiteExporter:
    """Stores the latest value by event time for each metric path and time bucket, even if it arrives late."""

    def __init__(
        self,
        lake: Lake,
        rules: Sequence[Rule],
        added_labels: Mapping[str, str] | None = None,
        step_seconds: int = SCRAPE_SECONDS,
    ) -> None:
        self.rules = rules
        self.added_labels = added_labels
        self.step_seconds = step_seconds
        self.samples = lake.table("telemetry.graphite_samples")
        self.invalid_lines = lake.table("telemetry.graphite_invalid_lines")

    def apply_batch(self, lines_df: DataFrame, batch_name: str) -> None:
        """Upsert a batch's samples, resolving conflicts by event time and then value, and quarantine invalid lines."""
        with cached(
            align(valid_lines(lines_df), ["path"], "sample_time", self.step_seconds)
        ) as points_df:
            samples_df = name_paths(points_df, self.rules, self.added_labels)
            changes_df = samples_df.withColumn(
                POSITION, F.struct("sample_time", "value")
            )
            self.samples.merge(
                changes_df, ["path", "step_start"], partition_by_day("step_start")
            )
        invalid_df = (
            parse_lines(lines_df)
            .where("NOT valid")
            .select("received_at", "raw_line")
            .distinct()
        )
        self.invalid_lines.merge(
            invalid_df, invalid_df.columns, partition_by_day("received_at")
        )
