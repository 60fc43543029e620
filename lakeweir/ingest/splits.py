"""Column statistics for range-partitioned parallel reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampType

from lakeweir.functions.columns import quoted
from lakeweir.sources.jdbc import DEFAULT_RANGES

# A KLL sketch of this size has a rank error of about 0.04% and stores 64-bit values without precision loss.
_SKETCH_SIZE = 8192


def compute_column_bounds(
    df: DataFrame, columns: Sequence[str], n_ranges: int = DEFAULT_RANGES
) -> DataFrame:
    """Compute each candidate column's bounds, null count and supported range count in a single pass.

    Bounds are integers: epoch days for dates and epoch microseconds for timestamps.
    """

    def build_stats_sql(name: str) -> str:
        value = _as_integer(quoted(name), df.schema[name].dataType)
        return f"""struct(
            min({value}) AS lower_bound, max({value}) AS upper_bound, count_if({value} IS NULL) AS null_rows)"""

    stats_map = F.map_from_arrays(
        F.lit(list(columns)),
        F.array(*[F.expr(build_stats_sql(name)) for name in columns]),
    )
    stats_df = df.agg(stats_map.alias("by_column")).selectExpr(
        "explode(by_column) AS (column_name, found)"
    )
    return stats_df.selectExpr(
        "column_name",
        "found.*",
        f"IF(found.lower_bound IS NULL, 1, {n_ranges}) AS range_count",
    )


def compute_split_points(
    df: DataFrame, column: str, n_ranges: int = DEFAULT_RANGES
) -> DataFrame:
    """Return approximate quantiles that split an integer column into ``n_ranges`` ranges with similar row counts.

    The result has ``cut_no``, ``cut_value`` and the exact ``value_count``. It is empty if there are no non-null values.
    """
    value = F.col(quoted(column)).cast("bigint")
    sketch_df = df.agg(
        F.kll_sketch_agg_bigint(value, _SKETCH_SIZE).alias("sketch"),
        F.count(value).alias("value_count"),
    ).where("value_count > 0")
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([i / n_ranges for i in range(1, n_ranges)])
    )
    split_points_df = sketch_df.select(
        F.posexplode(quantiles).alias("place", "cut_value"), "value_count"
    )
    return split_points_df.selectExpr("place + 1 AS cut_no", "cut_value", "value_count")


def _as_integer(column: str, data_type: DataType) -> str:
    if isinstance(data_type, TimestampType):
        return f"unix_micros({column})"
    numeric_expr = f"unix_date({column})" if isinstance(data_type, DateType) else column
    return f"CAST({numeric_expr} AS BIGINT)"
