"""Top-N per group and deterministic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeweir.functions.columns import ColumnOrName, quoted
from lakeweir.functions.keys import row_key

NUM_SALTS = 256


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank_no``. ``order`` must not have ties.

    Rows are ranked within ``NUM_SALTS`` salt buckets per group, then the top rows of all buckets are ranked
    together, so no task sorts an entire group.
    """

    def take_top_n(
        candidates: DataFrame, *partition_columns: ColumnOrName
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order)
        )
        return candidates.withColumn("rank_no", rank).where(F.col("rank_no") <= n)

    return take_top_n(
        take_top_n(
            df, *keys, F.pmod(F.xxhash64(*map(quoted, df.columns)), F.lit(NUM_SALTS))
        ),
        *keys,
    )


def sample_keys(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``sample_size`` of a table's unique keys by taking those with the smallest seeded hashes.

    The sample is independent of row order and partitioning, and a smaller sample is a prefix of a
    larger one. Each task keeps only its smallest hashes, so the table isn't shuffled, and only the
    sampled rows are numbered.
    """
    key_columns = [quoted(key) for key in keys]
    sampled = (
        df.select(*key_columns, row_key(F.lit(seed), *key_columns).alias("draw"))
        .orderBy("draw")
        .limit(sample_size)
    )
    return sampled.withColumn("pick_no", F.row_number().over(Window.orderBy("draw")))
