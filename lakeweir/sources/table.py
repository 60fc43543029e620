"""The table interface and partitioning helpers used by jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir.functions.clock import SECONDS_PER_DAY, time_bucket_index

KEY_BUCKETS = 16
DELETED = "_deleted"
POSITION = "_position"


class Table(Protocol):
    """A table in which every write is one atomic commit, so readers never see a partial write."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def schema(self) -> StructType:
        """Return the table schema."""

    def properties(self) -> dict[str, str]:
        """Return the table properties."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def replace(
        self, rows: DataFrame, properties: Mapping[str, str] | None = None
    ) -> None:
        """Create the table, or overwrite its data, schema and properties."""

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        partition: Column | None = None,
        defer: bool = False,
    ) -> None:
        """Merge one change per key, creating the table if it doesn't exist.

        ``changes_df`` has the table's columns plus two optional ones. If ``DELETED`` is true, the key's row
        is deleted; otherwise it is upserted. With ``POSITION``, a change is applied only if no higher
        position has been merged for its key, so late and replayed changes are safe. Without it, the last
        write wins. Merges into a given table must either always or never include positions.

        ``partition`` is an integer derived from the key, such as ``partition_by_day`` of a key timestamp. Formats
        without file-level updates rewrite only the affected partitions. With ``defer``, that rewrite is
        postponed until ``settle``; the changes are still committed and visible immediately.
        """

    def settle(self, partition: Column | None = None) -> None:
        """Compact all deferred merges in a single rewrite, without changing the table's contents."""


def partition_by_day(time_column: str) -> Column:
    """Partition a time series by UTC day, so that a batch of recent rows doesn't rewrite older partitions."""
    return time_bucket_index(time_column, SECONDS_PER_DAY)


def partition_by_bucket(column: str, num_buckets: int = KEY_BUCKETS) -> Column:
    """Hash-partition keyed state by a key column that has few distinct values per batch."""
    return F.pmod(F.xxhash64(column), F.lit(num_buckets))
