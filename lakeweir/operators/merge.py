"""Row-level upserts, updates and deletes on keyed tables, expressed as DataFrame transformations.

Each operation deduplicates its source by key before joining, so a hot key reaches the join only once. If few
keys remain, they are broadcast and the target is not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import ColumnOrName, quoted
from lakeweir.operators.joins import broadcast_if_small
from lakeweir.sources.scratch import save


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row for each key according to ``order``, with nulls sorting lowest.

    Uses an aggregation instead of a window so that rows are reduced map-side before the shuffle.
    """
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    latest = df.groupBy(*map(quoted, keys)).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_latest")
    )
    return latest.select(
        *[
            quoted(name) if name in keys else f"_latest.{quoted(name)}"
            for name in df.columns
        ]
    )


def upsert(
    target: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    outcome_column: str | None = None,
) -> DataFrame:
    """Overwrite every column of matched target rows, even with nulls, and insert the unmatched staged rows.

    Staged rows are deduplicated to the latest per key by ``order``; those with a null key are ignored.
    If set, ``outcome_column`` names an added column containing ``updated``, ``inserted`` or ``kept``.
    """
    key_columns = [quoted(key) for key in keys]
    columns = [quoted(name) for name in target.columns]
    latest = save(
        get_latest_per_key(staged.dropna(subset=key_columns), keys, order).select(
            *columns
        )
    )
    unchanged = target.join(broadcast_if_small(latest), list(keys), "left_anti")
    if outcome_column is None:
        return latest.rows.unionByName(unchanged)
    matched = target.selectExpr(*key_columns, "true AS _matched").join(
        broadcast_if_small(latest), list(keys), "left_semi"
    )
    outcome = (
        F.when(F.col("_matched"), "updated").otherwise("inserted").alias(outcome_column)
    )
    upserted = latest.rows.join(matched, list(keys), "left").select(*columns, outcome)
    return upserted.unionByName(unchanged.withColumn(outcome_column, F.lit("kept")))


def delete_matching(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the target rows whose key occurs in ``source``. Null and unmatched source keys are ignored."""
    delete_keys = broadcast_if_small(source.select(*map(quoted, keys)).distinct())
    return target.join(delete_keys, list(keys), "left_anti").select(
        *map(quoted, target.columns)
    )


def update_matching(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Apply ``assignments`` once to each target row whose key occurs in ``source``; never insert.

    Expressions are evaluated against the row's pre-update values. Key columns can't be assigned.
    """
    invalid_columns = [
        name for name in assignments if name in keys or name not in target.columns
    ]
    if invalid_columns:
        raise ValueError(
            f"Only the target's non-key columns can be assigned, not {invalid_columns}"
        )
    update_keys = broadcast_if_small(
        source.select(*map(quoted, keys)).distinct().withColumn("_matched", F.lit(True))
    )
    updates = {
        name: F.when(F.col("_matched"), value).otherwise(F.col(quoted(name)))
        for name, value in assignments.items()
    }
    return (
        target.join(update_keys, list(keys), "left")
        .withColumns(updates)
        .select(*map(quoted, target.columns))
    )
