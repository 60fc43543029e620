"""Audit reports on a decoded change log: merge metrics, changed columns, schema drift and lag."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.cdc.envelope import DELETE_OP, ChangeFeed
from lakeweir.functions.clock import utc_date
from lakeweir.functions.columns import quoted
from lakeweir.sources.message_log import LOG_ORDER, RECORD_ID

LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def count_merge_effects(
    snapshot: DataFrame, changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Return one row of inserted, updated, deleted and untouched counts for merging ``changes`` into ``snapshot``."""
    records = changes.select(
        F.struct(*feed.key_fields).alias("key"), "op", *LOG_ORDER
    ).distinct()
    net_changes = records.groupBy("key").agg(
        F.count("*").alias("key_changes"),
        (F.max_by("op", F.struct(*LOG_ORDER)) == DELETE_OP).alias("is_delete"),
    )
    existing_keys = snapshot.select(
        F.struct(*map(quoted, feed.keys)).alias("key"), F.lit(True).alias("is_stored")
    )
    counts = existing_keys.join(net_changes, "key", "full").selectExpr(
        "count(is_stored) AS snapshot_rows",
        "coalesce(sum(key_changes), 0) AS changes",
        "coalesce(sum(key_changes - 1), 0) AS superseded",
        "count_if(NOT is_delete AND is_stored IS NULL) AS inserted",
        "count_if(NOT is_delete AND is_stored) AS updated",
        "count_if(is_delete AND is_stored) AS deleted",
        "count_if(is_delete AND is_stored IS NULL) AS unknown_deletes",
        "count_if(is_delete IS NULL) AS untouched",
    )
    final_rows = F.expr("snapshot_rows + inserted - deleted AS final_rows")
    return counts.select(F.lit(feed.topic).alias("topic"), "*", final_rows)


def changed_columns(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """For each column, count the updates that change its value, set it to null, or replace a null.

    Only updates with a before image are counted. The changes must come from a feed that uses ``with_images``.
    """
    effect_exprs = [
        f"""CASE WHEN before.{name} <=> after.{name} THEN 'same' WHEN after.{name} IS NULL THEN 'cleared'
                 WHEN before.{name} IS NULL THEN 'filled' ELSE 'other' END"""
        for name in map(quoted, feed.row_schema.names)
    ]
    updates = changes.where("op = 'u' AND before IS NOT NULL")
    deduplicated = updates.selectExpr(
        *RECORD_ID, f"array({', '.join(effect_exprs)}) AS effects"
    ).distinct()
    effects_by_column = F.map_from_arrays(F.lit(feed.row_schema.names), "effects")
    exploded = deduplicated.select(
        "topic", F.explode(effects_by_column).alias("column_name", "effect")
    )
    return exploded.groupBy("topic", "column_name").agg(
        F.expr("count(*) AS updates"),
        F.expr("count_if(effect <> 'same') AS changed"),
        F.expr("count_if(effect = 'cleared') AS set_to_null"),
        F.expr("count_if(effect = 'filled') AS set_from_null"),
    )


def summarize_schema_drift(changes: DataFrame) -> DataFrame:
    """Aggregate schema ``drift`` in inserts and updates by topic, schema version and column.

    A field that is ``not_in_target`` is dropped by the merge, and ``values_lost`` counts its non-null
    values. A column that is ``not_in_source`` is set to null by every change with that schema version.
    """
    upserts = changes.where(F.col("op") != DELETE_OP)
    drift_records = upserts.selectExpr(
        *RECORD_ID, "schema_id", "produced_at", "inline(drift)"
    ).distinct()
    return drift_records.groupBy("topic", "schema_id", "column_name", "drift").agg(
        F.count("*").alias("changes"),
        F.count_if("value_lost").alias("values_lost"),
        F.min("produced_at").alias("first_produced"),
    )


def estimate_lag_quantiles(
    changes: DataFrame, quantiles: Mapping[str, float] = LAG_QUANTILES
) -> DataFrame:
    """Estimate quantiles of the lag from source commit to the log, in milliseconds, per topic and UTC day."""
    lags = changes.where("commit_time IS NOT NULL").select(
        *RECORD_ID,
        utc_date("commit_time").alias("commit_day"),
        F.expr("unix_millis(produced_at) - unix_millis(commit_time) AS lag_ms"),
    )
    estimates = F.percentile_approx(
        "lag_ms", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        lags.distinct()
        .groupBy("topic", "commit_day")
        .agg(
            F.count("*").alias("changes"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("lag_ms").alias("max_ms"),
        )
    )
