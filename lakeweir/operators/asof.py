"""As-of join: match each row to the nearest row in time without a per-key cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.operators.joins import lookup_join
from lakeweir.operators.ordered import with_running_max

_DIRECTION_SIGNS = {"backward": 1, "forward": -1}
# 2**32 microseconds are about 72 minutes.
_BLOCK_BITS = 32


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    direction: str,
) -> DataFrame:
    """Left-join each row to the right row with the same ``keys`` that is nearest in time.

    ``backward`` matches the latest right row at or before ``left_time`` and ``forward`` the earliest at or
    after it, with no tolerance limit. The added columns are null if there is no match or a key or time is null.
    Both sides are unioned into one timeline per key, and a running max propagates the nearest right row.
    """
    if direction not in _DIRECTION_SIGNS:
        raise ValueError(f"The direction is 'backward' or 'forward', not {direction!r}")
    sign = _DIRECTION_SIGNS[direction]
    value_columns = [name for name in right.columns if name not in keys]

    candidates = (
        right.dropna(subset=[*keys, right_time])
        .distinct()
        .withColumn("_at", F.unix_micros(right_time) * sign)
        .select(*keys, "_at", F.struct("_at", *value_columns).alias("_offer"))
    )
    probes = (
        left.select(*keys, left_time)
        .dropna()
        .distinct()
        .withColumn("_at", F.unix_micros(left_time) * sign)
    )
    timeline = candidates.unionByName(probes, allowMissingColumns=True)
    # Right rows have a null left_time and nulls sort first, so exact timestamp matches are included.
    filled = with_running_max(
        timeline,
        keys,
        ["_at", left_time],
        F.shiftright("_at", _BLOCK_BITS),
        "_match",
        "_offer",
    )
    matches = filled.where(F.isnotnull(left_time)).select(
        *keys, left_time, *[f"_match.{name}" for name in value_columns]
    )
    return lookup_join(left, matches, [*keys, left_time], "left")
