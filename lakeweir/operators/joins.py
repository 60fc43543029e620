"""Skew-safe joins that broadcast a side only after measuring its size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from lakeweir.functions.columns import quoted
from lakeweir.sources.scratch import MaterializedResult, save

BROADCAST_LIMIT_SETTING = "spark.lakeweir.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
MIN_HOT_ROWS = 1_000
SALTS_PER_PARTITION = 4
ROWS_PER_CELL_SIDE = 5_000


def broadcast_if_small(rows: DataFrame | MaterializedResult) -> DataFrame:
    """Materialize a join side with unique keys, and hint a broadcast join if it is small or a sort-merge join if not.

    With adaptive query execution alone, the other side would already be shuffling by the time the size is known.
    """
    materialized = rows if isinstance(rows, MaterializedResult) else save(rows)
    return (
        F.broadcast(materialized.rows)
        if _fits_broadcast(materialized)
        else materialized.rows.hint("merge")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | MaterializedResult,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one row per key; ``how`` is ``inner`` or ``left``.

    The lookup is materialized and measured first. If it fits the broadcast limit, it is broadcast and
    ``rows`` is not shuffled. Otherwise the keys of ``rows`` are counted to detect skew. Hot keys are salted in
    proportion to their row counts, with the lookup row replicated for each salt. Other keys are not salted.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is 'inner' or 'left', not {how!r}")
    materialized = lookup if isinstance(lookup, MaterializedResult) else save(lookup)
    if _fits_broadcast(materialized):
        return rows.join(F.broadcast(materialized.rows), list(keys), how)
    hot_keys = _find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(materialized.rows.hint("merge"), list(keys), how)

    def with_salt_counts(df: DataFrame) -> DataFrame:
        key_hash = F.xxhash64(
            *[F.col(quoted(key)).try_cast(rows.schema[key].dataType) for key in keys]
        )
        return df.withColumn("_key_hash", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )

    # Salt by row position so that duplicate rows are spread too. Sorting first keeps task retries deterministic.
    sorted_rows = with_salt_counts(rows).sortWithinPartitions(
        F.when(F.isnotnull("_salts"), _content_hash(rows))
    )
    salt = F.expr("coalesce(pmod(xxhash64(monotonically_increasing_id()), _salts), 0)")
    salted = sorted_rows.withColumn("_salt", salt).drop("_key_hash", "_salts")
    replicated = with_salt_counts(materialized.rows).withColumn(
        "_salt", F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    )
    return salted.join(
        replicated.drop("_key_hash", "_salts").hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _content_hash(rows: DataFrame) -> Column:
    types = {quoted(field.name): field.dataType for field in rows.schema}
    return F.xxhash64(
        *[
            c if isinstance(dtype, AtomicType) else F.col(c).cast("string")
            for c, dtype in types.items()
        ]
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return ``(_key_hash, _salts)`` for keys that exceed half an average shuffle partition, or None if none do.

    The number of hot keys is always less than twice the partition count, regardless of input size.
    """
    counts = rows.groupBy(F.xxhash64(*map(quoted, keys)).alias("_key_hash")).agg(
        F.expr("count(*) AS n")
    )
    frequent = counts.selectExpr(
        f"IF(n > {MIN_HOT_ROWS}, _key_hash, NULL) AS _key_hash", "n"
    )
    key_counts = save(
        frequent.groupBy("_key_hash").agg(F.sum("n").alias("n")),
        total=F.expr("coalesce(sum(n), 0)"),
        largest=F.expr("coalesce(max(IF(_key_hash IS NULL, 0, n)), 0)"),
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = max(MIN_HOT_ROWS, key_counts.totals["total"] // (2 * num_partitions))
    if key_counts.totals["largest"] <= threshold:
        key_counts.discard()
        return None
    hot_keys = key_counts.rows.where(f"_key_hash IS NOT NULL AND n > {threshold}")
    return hot_keys.selectExpr(
        "_key_hash", f"{SALTS_PER_PARTITION} * ceil(n / {threshold}) AS _salts"
    )


def grid_join(left: MaterializedResult, right: DataFrame, key: str) -> DataFrame:
    """Inner-join two sets of distinct rows on a ``key`` that may be skewed on either or both sides.

    ``left`` is broadcast if it fits the broadcast limit. Otherwise each hot key is salted over a 2D grid:
    the left side is hashed to grid rows and replicated across columns, and the right side vice versa. Each pair
    is joined in exactly one cell, and no cell gets much more than ``ROWS_PER_CELL_SIDE`` rows from either side.
    """
    if _fits_broadcast(left):
        return F.broadcast(left.rows).join(right, key)
    tagged_keys = left.rows.selectExpr(key, "true AS is_left").unionByName(
        right.selectExpr(key, "false AS is_left")
    )
    grid_sizes = tagged_keys.groupBy(key).agg(
        F.expr(f"ceil(count_if(is_left) / {ROWS_PER_CELL_SIDE}) AS _rows"),
        F.expr(f"ceil(count_if(NOT is_left) / {ROWS_PER_CELL_SIDE}) AS _columns"),
    )
    hot_key_grids = save(grid_sizes.where("_rows > 1 OR _columns > 1"))

    def assign_cells(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        columns = [quoted(name) for name in df.columns]
        return lookup_join(df, hot_key_grids, [key], "left").selectExpr(
            *columns,
            f"pmod(xxhash64({', '.join(columns)}), greatest({hash_axis}s, 1)) AS {hash_axis}",
            f"explode(sequence(0, greatest({replicate_axis}s, 1) - 1)) AS {replicate_axis}",
        )

    join_keys = [key, "_row", "_column"]
    return (
        assign_cells(left.rows, "_row", "_column")
        .join(assign_cells(right, "_column", "_row"), join_keys)
        .drop(*join_keys[1:])
    )


def _fits_broadcast(materialized: MaterializedResult) -> bool:
    limit = materialized.rows.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return materialized.memory_bytes <= int(limit)
