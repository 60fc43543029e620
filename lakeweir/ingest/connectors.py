"""Source connectors that read snapshots from a live database server or its Parquet exports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir.ingest.source_table import SourceTable
from lakeweir.operators.projection import conform_to_schema, union_all
from lakeweir.sources import jdbc
from lakeweir.sources.datasets import SCHEMAS, read_dataset

# Queries for one database's metadata. {database} is its quoted name, {tables} a list of string literals.
_COLUMN_QUERIES = {
    "mysql": """
        SELECT table_name, column_name, ordinal_position, data_type, column_type, column_key, extra, is_nullable,
               column_default, character_maximum_length, numeric_precision, numeric_scale
        FROM information_schema.columns
        WHERE CONCAT(table_schema, '.', table_name) IN ({tables})""",
    "mssql": """
        SELECT c.TABLE_NAME, c.COLUMN_NAME, c.ORDINAL_POSITION, c.DATA_TYPE, c.DATA_TYPE AS COLUMN_TYPE,
               CASE WHEN i.name IS NULL THEN '' ELSE 'identity' END AS EXTRA, c.IS_NULLABLE, c.COLUMN_DEFAULT,
               c.CHARACTER_MAXIMUM_LENGTH, c.NUMERIC_PRECISION, c.NUMERIC_SCALE
        FROM {database}.INFORMATION_SCHEMA.COLUMNS c
        JOIN {database}.sys.schemas s ON s.name = c.TABLE_SCHEMA
        JOIN {database}.sys.objects o ON o.schema_id = s.schema_id AND o.name = c.TABLE_NAME
        LEFT JOIN {database}.sys.identity_columns i ON i.object_id = o.object_id AND i.name = c.COLUMN_NAME
        WHERE CONCAT(c.TABLE_SCHEMA, '.', c.TABLE_NAME) IN ({tables})""",
}
_KEY_USAGE_QUERY = """
    SELECT u.TABLE_NAME, u.CONSTRAINT_NAME, k.CONSTRAINT_TYPE, u.COLUMN_NAME, u.ORDINAL_POSITION
    FROM {catalog}INFORMATION_SCHEMA.KEY_COLUMN_USAGE u
    JOIN {catalog}INFORMATION_SCHEMA.TABLE_CONSTRAINTS k
      ON k.TABLE_SCHEMA = u.TABLE_SCHEMA AND k.TABLE_NAME = u.TABLE_NAME AND k.CONSTRAINT_NAME = u.CONSTRAINT_NAME
    WHERE CONCAT(u.TABLE_SCHEMA, '.', u.TABLE_NAME) IN ({tables})"""


class Source(Protocol):
    """Interface for reading table data and metadata from a database server."""

    def columns(self, tables: Sequence[SourceTable]) -> DataFrame:
        """Return column metadata for the given tables."""

    def key_usage(self, tables: Sequence[SourceTable]) -> DataFrame:
        """Return the key constraint columns of the given tables."""

    def read(self, table: SourceTable, partition_column: str | None) -> DataFrame:
        """Return all rows of a table."""


@dataclass(frozen=True)
class ExportedSource:
    """A ``Source`` backed by exports in a data directory. ``datasets`` maps table names to dataset names."""

    spark: SparkSession
    data_dir: str
    server_name: str
    datasets: Mapping[str, str]

    def columns(self, tables: Sequence[SourceTable]) -> DataFrame:
        """Return column metadata for the given tables."""
        return self._metadata("column_catalog", tables)

    def key_usage(self, tables: Sequence[SourceTable]) -> DataFrame:
        """Return the key constraint columns of the given tables."""
        return self._metadata("key_usage", tables)

    def read(self, table: SourceTable, partition_column: str | None) -> DataFrame:
        """Return all rows of a table. Spark partitions file reads automatically, so ``partition_column`` is unused."""
        if table.name not in self.datasets:
            raise LookupError(f"{self.server_name} has no table {table.name}")
        return read_dataset(self.spark, self.data_dir, self.datasets[table.name])

    def _metadata(self, dataset: str, tables: Sequence[SourceTable]) -> DataFrame:
        names = [f"{table.database}.{table.table}" for table in tables]
        df = read_dataset(self.spark, self.data_dir, dataset).where(
            F.col("server_name") == self.server_name
        )
        return df.where(F.concat_ws(".", "table_schema", "table_name").isin(names))


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC ``Source`` for MySQL or SQL Server that uses at most ``ranges`` connections per table."""

    spark: SparkSession
    database: jdbc.Database
    server_name: str
    ranges: int = jdbc.DEFAULT_RANGES

    def columns(self, tables: Sequence[SourceTable]) -> DataFrame:
        """Return column metadata for the given tables."""
        return self._metadata(
            "column_catalog", tables, _COLUMN_QUERIES[self.database.dialect].format
        )

    def key_usage(self, tables: Sequence[SourceTable]) -> DataFrame:
        """Return the key constraint columns of the given tables."""

        def build_query(database: str, tables: str) -> str:
            return _KEY_USAGE_QUERY.format(
                catalog=f"{database}." if self._has_owners else "", tables=tables
            )

        return self._metadata("key_usage", tables, build_query)

    def read(self, table: SourceTable, partition_column: str | None) -> DataFrame:
        """Return all rows of a table, read in parallel if a partition column is given."""
        return jdbc.read_table(
            self.spark,
            self.database,
            self._name_parts(table),
            partition_column,
            self.ranges,
        )

    @property
    def _has_owners(self) -> bool:
        return self.database.dialect == "mssql"

    def _name_parts(self, table: SourceTable) -> list[str]:
        return (
            [table.database, "dbo", table.table]
            if self._has_owners and len(table.parts) == 2
            else table.parts
        )

    def _metadata(
        self,
        dataset: str,
        tables: Sequence[SourceTable],
        build_query: Callable[..., str],
    ) -> DataFrame:
        """Query each database's metadata separately, as SQL Server has one ``information_schema`` per database."""
        metadata_dfs = []
        for database, group in groupby(
            sorted(tables, key=lambda table: table.parts), lambda table: table.database
        ):
            names = [
                ".".join(self._name_parts(table)[-2:]).replace("'", "''")
                for table in group
            ]
            query = build_query(
                database=self.database.quote(database),
                tables=", ".join(f"'{name}'" for name in names),
            )
            df = jdbc.read_query(self.spark, self.database, query)
            source_info = {
                "server_name": self.server_name,
                "dialect": self.database.dialect,
                "table_schema": database,
            }
            df = df.toDF(*map(str.lower, df.columns)).withColumns(
                {k: F.lit(v) for k, v in source_info.items()}
            )
            metadata_dfs.append(
                conform_to_schema(
                    df, StructType.fromDDL(SCHEMAS[dataset]), fill_missing=True
                )
            )
        return union_all(metadata_dfs)
