"""Skew-safe lag, lead and running aggregates over ordered groups of any size.

A standard window sorts an entire group in one task. Here each group is split into blocks by an expression
that is non-decreasing in the sort order, such as the hour of a timestamp or the high bits of an offset. Blocks
are windowed independently, and only their boundary rows or summaries are combined to carry values across blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeweir.functions.clock import epoch_hour, seconds_between
from lakeweir.functions.columns import ColumnOrName

_BLOCK_BITS = 14


def block_id_from_number(number: ColumnOrName, max_value: int = 0) -> Column:
    """Return a block ID expression for groups ordered by an integer, with 16,384 consecutive values per block.

    If ``max_value`` is given, blocks grow as needed so that the block count never exceeds the block size.
    """
    return F.shiftright(number, max(_BLOCK_BITS, (max_value.bit_length() + 1) // 2))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    columns: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row in the group; null for the first row.

    ``where`` filters the result. Passing it here drops most rows before the second shuffle.
    """
    return _with_neighbour(
        df, keys, order, block, "previous", F.lag(F.struct(*columns)), where
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    columns: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the following row in the group; null for the last row."""
    return _with_neighbour(
        df, keys, order, block, "next", F.lead(F.struct(*columns)), where
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    output_column: str,
    value: ColumnOrName,
    next_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column`` with the running sum of ``value`` within each group. ``value`` must not be null.

    If ``next_columns`` is given, the same pass also adds the ``next`` struct, as ``with_next`` would.
    """
    aggregated = _with_block_aggregates(
        df, keys, order, block, output_column, value, F.sum, next_columns
    )
    return aggregated.withColumn(
        output_column, F.col(output_column) + F.zeroifnull("_carry")
    ).drop("_carry")


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    output_column: str,
    value: ColumnOrName,
) -> DataFrame:
    """Add ``output_column`` with the running maximum of ``value`` within each group, ignoring nulls."""
    aggregated = _with_block_aggregates(
        df, keys, order, block, output_column, value, F.max
    )
    return aggregated.withColumn(
        output_column, F.greatest(output_column, "_carry")
    ).drop("_carry")


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    state_column: str,
    max_gap_seconds: float,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return one row per session, with its ``started_at`` and ``ended_at``.

    A new session starts when ``state_column`` changes or the gap between rows exceeds ``max_gap_seconds``.
    ``aggregations`` maps columns to functions that can re-aggregate their partial results, such as sum or max. The
    input is shuffled once and reduced to sessions per hour; only the first and last of each hour can merge further.
    """

    def merge_sessions(
        sessions: DataFrame, partition_column: str, can_merge: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys, partition_column).orderBy("started_at")
        lagged = sessions.withColumn(
            "_before", F.lag(F.struct(state_column, "ended_at", "_block")).over(window)
        )
        within_gap = (
            seconds_between("_before.ended_at", "started_at") <= max_gap_seconds
        )
        is_same_session = (
            can_merge
            & within_gap
            & F.col("_before")[state_column].eqNullSafe(F.col(state_column))
        )
        session_start = F.max(
            F.when(is_same_session, None).otherwise(F.col("started_at"))
        ).over(window)
        grouped = lagged.withColumn("started_at", session_start).groupBy(
            *keys, partition_column, state_column, "started_at"
        )
        return grouped.agg(
            *[
                agg_func(name).alias(name)
                for name, agg_func in {"ended_at": F.max, **aggregations}.items()
            ]
        )

    events = df.withColumns(
        {
            "_block": epoch_hour(time_column),
            "started_at": F.col(time_column),
            "ended_at": F.col(time_column),
        }
    )
    hourly = merge_sessions(events, "_block", F.lit(True))
    tagged = hourly.withColumn(
        "_inside",
        _interior_block_id(Window.partitionBy(*keys, "_block").orderBy("started_at")),
    )
    return merge_sessions(
        tagged, "_inside", F.col("_before._block") != F.col("_block")
    ).drop("_inside")


def _interior_block_id(block_window: WindowSpec) -> Column:
    """Return the block ID, or null for a block's first and last rows so a group's boundary rows share a partition."""
    return F.when(
        F.isnotnull(F.lag("_block").over(block_window)),
        F.lead("_block").over(block_window),
    )


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    output_column: str,
    neighbour: Column,
    where: Column | None,
) -> DataFrame:
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    windowed = df.withColumn("_block", block).withColumns(
        {
            output_column: neighbour.over(block_window),
            "_inside": _interior_block_id(block_window),
        }
    )
    if where is not None:
        windowed = windowed.where(F.isnull("_inside") | where)
    boundary_window = Window.partitionBy(*keys, "_inside").orderBy(*order)
    result = windowed.withColumn(
        output_column, F.coalesce(output_column, neighbour.over(boundary_window))
    ).drop("_block", "_inside")
    return result if where is None else result.where(where)


def _with_block_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    output_column: str,
    value: ColumnOrName,
    agg_func: Callable[[ColumnOrName], Column],
    next_columns: Sequence[str] = (),
) -> DataFrame:
    """Add the running aggregate within each block, and ``_carry`` with the aggregate of all earlier blocks.

    The input is read twice but shuffled once, because the join to the block summaries reuses the window's partitioning.
    """
    blocked = df.withColumn("_group", F.struct(*keys, block.alias("_block")))
    block_window = Window.partitionBy("_group").orderBy(*order)
    group_window = Window.partitionBy(*[F.col("_group")[key] for key in keys]).orderBy(
        "_group._block"
    )
    block_exprs = {
        output_column: agg_func(value).over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )
    }
    summary_exprs = [agg_func(value).alias("_total")]
    carry_exprs = [
        agg_func("_total")
        .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry")
    ]
    if next_columns:
        block_exprs["next"] = F.lead(F.struct(*next_columns)).over(block_window)
        summary_exprs.append(
            F.min_by(F.struct(*next_columns), F.struct(*order)).alias("_first")
        )
        carry_exprs.append(F.lead("_first").over(group_window).alias("_beyond"))
    prefix_aggregates = (
        blocked.groupBy("_group").agg(*summary_exprs).select("_group", *carry_exprs)
    )
    joined = (
        blocked.withColumns(block_exprs)
        .join(prefix_aggregates.hint("merge"), "_group")
        .drop("_group")
    )
    return (
        joined.withColumn("next", F.coalesce("next", "_beyond")).drop("_beyond")
        if next_columns
        else joined
    )
