"""Named tables in a Spark catalog.

Reads, appends and partition overwrites work in every catalog. ``replace`` and ``merge`` require a
transactional table format such as Iceberg.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriterV2, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir.functions.columns import quoted
from lakeweir.operators.projection import conform_to_schema
from lakeweir.sources.scratch import save
from lakeweir.sources.table import DELETED, POSITION

_FILE_FORMATS = ("parquet", "orc")


class CatalogTable:
    """A ``Table`` addressed by a multipart identifier, such as ``("lake", "store_bronze", "orders")``."""

    def __init__(
        self,
        spark: SparkSession,
        name_parts: Sequence[str],
        table_format: str,
        location: str | None = None,
    ) -> None:
        self.spark = spark
        self.name_parts = tuple(name_parts)
        self.name = ".".join(map(quoted, name_parts))
        self.table_format = table_format
        self.location = location

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def schema(self) -> StructType:
        """Return the table schema."""
        return self.read().schema

    def properties(self) -> dict[str, str]:
        """Return the table properties."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.spark.table(self.name)

    def create(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create the table from ``rows``, creating its namespace if needed."""
        writer = self._definition(
            _rebalance_by_partition(rows, partition_by), properties
        )
        (writer.partitionedBy(*partition_by) if partition_by else writer).create()

    def append(self, rows: DataFrame) -> None:
        """Append rows, upcasting them to the table's column types. Creates the table if it doesn't exist."""
        if self.exists():
            self._in_table_order(rows).write.insertInto(self.name)
        else:
            self.create(rows)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``rows``, leaving other partitions' files untouched."""
        partition_by = [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]
        rows = _rebalance_by_partition(self._in_table_order(rows), partition_by)
        if self.table_format not in _FILE_FORMATS:
            rows.writeTo(self.name).overwritePartitions()
            return
        if self.location is None or not partition_by:
            raise ValueError(
                f"{self.name} needs a location and partition columns to be overwritten by partition"
            )
        writer = (
            conform_to_schema(rows, self.schema())
            .write.format(self.table_format)
            .partitionBy(*partition_by)
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(
            self.location
        )
        self.spark.catalog.recoverPartitions(self.name)

    def replace(
        self, rows: DataFrame, properties: Mapping[str, str] | None = None
    ) -> None:
        """Create the table, or replace its data, schema and properties, and clear all merged positions."""
        self._definition(rows, properties).createOrReplace()
        positions = self._positions()
        if positions.exists():
            positions.replace(positions.read().limit(0))

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        partition: Column | None = None,
        defer: bool = False,
    ) -> None:
        """Apply one change per key with a single ``MERGE``, which finds the affected files without ``partition``.

        Positions are stored in a side table so that other engines see no tombstones or metadata columns. It is
        committed second, so after a failure between the two commits the replay simply merges the same rows again.
        """
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        if POSITION not in changes.columns:
            self._merge(changes, keys)
            return
        positions = self._positions()
        if positions.exists():
            is_late = F.expr(
                f"{_merge_condition(keys)} AND stored.merged_position > incoming.{POSITION}"
            )
            changes = changes.alias("incoming").join(
                positions.read().alias("stored"), is_late, "left_anti"
            )
        staged = save(changes)
        self._merge(staged.rows.drop(POSITION), keys)
        positions.merge(
            staged.rows.selectExpr(
                *map(quoted, keys), f"{POSITION} AS merged_position"
            ),
            keys,
        )
        staged.discard()

    def settle(self, partition: Column | None = None) -> None:
        """No-op: merges are never deferred because the table format decides when a ``MERGE`` rewrites files."""

    def _merge(self, changes: DataFrame, keys: Sequence[str]) -> None:
        if self.exists():
            schema = self.schema()
            self._run_merge(
                conform_to_schema(changes, schema, keep=[DELETED]), schema.names, keys
            )
        else:
            self.create(changes.where(f"NOT {DELETED}").drop(DELETED))

    def _run_merge(
        self, changes: DataFrame, columns: Sequence[str], keys: Sequence[str]
    ) -> None:
        view = f"changes_{uuid.uuid4().hex}"
        changes.createTempView(view)
        try:
            changes.sparkSession.sql(
                build_merge_statement(self.name, view, columns, keys)
            )
        finally:
            changes.sparkSession.catalog.dropTempView(view)
        # A micro-batch runs in a cloned session, so this session needs a refresh to see its commits.
        self.spark.catalog.refreshTable(self.name)

    def _positions(self) -> CatalogTable:
        *namespace, table = self.name_parts
        location = self.location and f"{self.location}__positions"
        return type(self)(
            self.spark, [*namespace, f"{table}__positions"], self.table_format, location
        )

    def _in_table_order(self, rows: DataFrame) -> DataFrame:
        return rows.select(*map(quoted, self.schema().names))

    def _create_namespace(self) -> None:
        statement = f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(map(quoted, self.name_parts[:-1]))}"
        if self.location and self.table_format in _FILE_FORMATS:
            # Without a location, the session catalog would create a local directory on the submitting machine.
            self.spark.sql(
                f"{statement} LOCATION :folder",
                {"folder": self.location.rpartition("/")[0]},
            )
        else:
            self.spark.sql(statement)

    def _definition(
        self, rows: DataFrame, properties: Mapping[str, str] | None
    ) -> DataFrameWriterV2:
        self._create_namespace()
        writer = rows.writeTo(self.name).using(self.table_format)
        for name, value in (properties or {}).items():
            writer = writer.tableProperty(name, value)
        return (
            writer.tableProperty("location", self.location) if self.location else writer
        )


def build_merge_statement(
    target: str, source: str, columns: Sequence[str], keys: Sequence[str]
) -> str:
    """Build the ``MERGE`` statement that applies upserts and deletes from ``source`` to ``target`` in one commit."""
    quoted_columns = [quoted(column) for column in columns]
    assignments = ", ".join(f"{name} = incoming.{name}" for name in quoted_columns)
    values = ", ".join(f"incoming.{name}" for name in quoted_columns)
    return f"""
        MERGE INTO {target} AS stored USING {source} AS incoming ON {_merge_condition(keys)}
        WHEN MATCHED AND incoming.{DELETED} THEN DELETE
        WHEN MATCHED THEN UPDATE SET {assignments}
        WHEN NOT MATCHED AND NOT incoming.{DELETED} THEN INSERT ({", ".join(quoted_columns)}) VALUES ({values})
    """


def _merge_condition(keys: Sequence[str]) -> str:
    return " AND ".join(
        f"stored.{key} IS NOT DISTINCT FROM incoming.{key}" for key in map(quoted, keys)
    )


def _rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by partition, splitting skewed partitions, to avoid every task writing to every partition."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows
