"""Exact medians of groups that don't fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.operators.joins import lookup_join
from lakeweir.operators.ordered import with_running_sum
from lakeweir.sources.scratch import materialize


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the ``median`` and ``value_count`` of ``column`` for each group. Values must be finite numbers.

    For an even count, the median is the mean of the two middle values. Spark's built-in ``median`` collects a
    group's values in one task's memory; this computes cumulative counts over a histogram in blocks instead.
    """
    histogram = df.groupBy(*keys, column).agg(F.count(column).alias("_weight"))
    # Each range partition is a block. The range boundaries are sampled, so materialize to keep them stable.
    partitioned = materialize(
        histogram.repartitionByRange(*keys, column).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    ranked = with_running_sum(
        partitioned, keys, [column], F.col("_range"), "_rank", "_weight"
    )
    group_counts = partitioned.groupBy(*keys).agg(F.sum("_weight").alias("value_count"))
    middle_values = lookup_join(ranked, group_counts, keys).where(
        "value_count BETWEEN 2 * (_rank - _weight) AND 2 * _rank"
    )
    return middle_values.groupBy(*keys, "value_count").agg(
        F.avg(column).alias("median")
    )
