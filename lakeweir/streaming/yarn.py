"""Streaming jobs on YARN ResourceManager polls: the sample exporter and the application tracker.

Responses can be duplicated and arrive arbitrarily late, so both jobs deduplicate on their tables' merge
keys. Using streaming state instead would require a watermark, which drops late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.labels import label_map
from lakeweir.operators.joins import broadcast_if_small
from lakeweir.operators.merge import get_latest_per_key
from lakeweir.operators.projection import union_all
from lakeweir.session import run_concurrently
from lakeweir.sources.folder_table import unsorted_writes
from lakeweir.sources.lake import Lake
from lakeweir.sources.scratch import save
from lakeweir.sources.table import partition_by_bucket, partition_by_day
from lakeweir.streaming.runner import cached
from lakeweir.telemetry import yarn
from lakeweir.telemetry.yarn import SCRAPE

_RESPONSE_KEY_COLUMNS = (*SCRAPE, "api_path")
_APP_KEY_COLUMNS = ("cluster_name", "app_id")
_APP_DETAIL_COLUMNS = (
    "app_name",
    "state",
    "final_status",
    "elapsed_ms",
    "tracking_url",
)


class YarnExporter:
    """Stores each poll as labelled samples and writes invalid responses to a rejects table."""

    def __init__(self, lake: Lake) -> None:
        self.samples = lake.table("telemetry.yarn_samples")
        self.rejects = lake.table("telemetry.yarn_rejected_responses")
        self._scrapes = lake.table("telemetry.yarn_scrapes")

    def apply_batch(self, responses: DataFrame, batch_name: str) -> None:
        """Upsert a batch into all three tables; the merge keys deduplicate repeated responses and replays."""
        with cached(responses), unsorted_writes(responses.sparkSession):
            merges = [
                (
                    self.samples,
                    _extract_samples(responses),
                    [*SCRAPE, "metric", "entry_no"],
                ),
                (
                    self.rejects,
                    responses.where(~yarn.is_good()).dropDuplicates(
                        list(_RESPONSE_KEY_COLUMNS)
                    ),
                    _RESPONSE_KEY_COLUMNS,
                ),
                (self._scrapes, responses.select(*SCRAPE).distinct(), SCRAPE),
            ]
            day_partition = partition_by_day("scraped_at")
            run_concurrently(
                responses.sparkSession,
                lambda merge: merge[0].merge(*merge[1:], day_partition),
                merges,
            )

    def scrape_report(self) -> DataFrame:
        """Count each scrape's stored samples by API endpoint, along with its rejected responses."""
        records = union_all(
            [
                self._scrapes.read().selectExpr(*SCRAPE, "'scrape' AS origin"),
                self.samples.read().selectExpr(*SCRAPE, "api_path AS origin"),
                self.rejects.read().selectExpr(*SCRAPE, "'reject' AS origin"),
            ]
        )
        origins = {
            "info_samples": yarn.INFO_PATH,
            "metric_samples": yarn.METRICS_PATH,
            "app_samples": yarn.APPS_PATH,
            "bad_responses": "reject",
        }
        counts = [
            F.count_if(F.col("origin") == origin).alias(name)
            for name, origin in origins.items()
        ]
        return records.groupBy(*SCRAPE).agg(*counts)


def _extract_samples(responses: DataFrame) -> DataFrame:
    endpoint_samples = [
        (
            yarn.INFO_PATH,
            yarn.info_samples(responses).withColumn("entry_no", F.lit(0)),
            yarn.INFO_LABELS,
        ),
        (
            yarn.METRICS_PATH,
            yarn.metric_samples(responses).withColumn("entry_no", F.lit(0)),
            (),
        ),
        (yarn.APPS_PATH, yarn.running_app_samples(responses), yarn.APP_LABELS),
    ]
    return union_all(
        samples.select(
            *SCRAPE,
            F.lit(api_path).alias("api_path"),
            "entry_no",
            "metric",
            "kind",
            label_map({name: name for name in ("cluster_name", *labels)}).alias(
                "labels"
            ),
            "value",
        )
        for api_path, samples, labels in endpoint_samples
    )


class AppTracker:
    """Tracks each application's latest state, first and last seen timestamps, and observation count."""

    def __init__(self, lake: Lake) -> None:
        self._apps = lake.table("telemetry.yarn_applications")
        self._counted = lake.table("telemetry.yarn_counted_polls")

    def apply_batch(self, responses: DataFrame, batch_name: str) -> None:
        """Update application states from the polls that no earlier batch has processed.

        Both tables record the batch that wrote each row, which makes replays idempotent: a replayed batch
        still treats its own polls as new, but skips the applications it has already updated.
        """
        saved_batch = save(
            _extract_app_observations(responses),
            earliest=F.min(F.unix_micros("scraped_at")),
        )
        observations = saved_batch.rows
        if self._counted.exists():
            is_recent = F.col("scraped_at") >= F.timestamp_micros(
                F.lit(saved_batch.totals["earliest"])
            )
            processed_polls = self._counted.read().where(
                is_recent & (F.col("batch_name") != batch_name)
            )
            observations = observations.join(processed_polls, list(SCRAPE), "left_anti")
        batch_col = F.lit(batch_name).alias("batch_name")
        states = self._updated_states(observations, batch_name).select("*", batch_col)
        self._apps.merge(states, _APP_KEY_COLUMNS, partition_by_bucket("cluster_name"))
        self._counted.merge(
            observations.select(*SCRAPE, batch_col).distinct(),
            SCRAPE,
            partition_by_day("scraped_at"),
        )

    def applications(self) -> DataFrame:
        """Return one row per application observed so far."""
        return self._apps.read().drop("batch_name")

    def _updated_states(self, observations: DataFrame, batch_name: str) -> DataFrame:
        states = observations.selectExpr(
            *_APP_KEY_COLUMNS,
            *_APP_DETAIL_COLUMNS,
            "scraped_at AS first_seen",
            "scraped_at AS last_seen",
            "1L AS sightings",
        ).withColumn("batch_name", F.lit(None).cast("string"))
        if self._apps.exists():
            observed_keys = broadcast_if_small(
                observations.select(*_APP_KEY_COLUMNS).distinct()
            )
            states = states.unionByName(
                self._apps.read().join(
                    observed_keys, list(_APP_KEY_COLUMNS), "left_semi"
                )
            )
        merged_states = states.groupBy(*_APP_KEY_COLUMNS).agg(
            F.max_by(F.struct(*_APP_DETAIL_COLUMNS), "last_seen").alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
            F.bool_or(F.col("batch_name").eqNullSafe(batch_name)).alias(
                "already_added"
            ),
        )
        return merged_states.where("NOT already_added").select(
            *_APP_KEY_COLUMNS, "latest.*", "first_seen", "last_seen", "sightings"
        )


def _extract_app_observations(responses: DataFrame) -> DataFrame:
    """Return one row per application and poll, keeping the first entry if there are duplicates."""
    entries = (
        yarn.app_entries(responses)
        .where("app_id IS NOT NULL")
        .withColumnRenamed("elapsed_time", "elapsed_ms")
    )
    observations = entries.select(
        *_APP_KEY_COLUMNS, "scraped_at", "entry_no", *_APP_DETAIL_COLUMNS
    )
    return get_latest_per_key(
        observations, [*_APP_KEY_COLUMNS, "scraped_at"], [-F.col("entry_no")]
    )
