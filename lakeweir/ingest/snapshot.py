"""Snapshot job: copy source tables to the bronze layer, isolating failures and reporting per-table results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeweir.ingest import metadata
from lakeweir.ingest.bronze import AUDIT, AuditColumns, write_snapshot
from lakeweir.ingest.connectors import Source
from lakeweir.ingest.source_table import SourceTable
from lakeweir.session import run_concurrently
from lakeweir.sources.lake import Lake
from lakeweir.sources.scratch import create_literal_df

log = logging.getLogger(__name__)


class SnapshotError(RuntimeError):
    """Raised when at least one table fails to load."""


@dataclass(frozen=True)
class TableLoad:
    """Load settings for one table. ``problem`` holds the exception if metadata discovery failed."""

    table: SourceTable
    keys: tuple[str, ...] = ()
    split_column: str | None = None
    problem: Exception | None = None


@dataclass(frozen=True)
class TableResult:
    """The result of loading one table."""

    source_table: str
    target: str
    status: str
    key_columns: str | None
    split_column: str | None
    row_count: int | None = None
    column_count: int | None = None
    error_text: str | None = None


@dataclass(frozen=True)
class SnapshotReport:
    """Per-table results of a snapshot run, in input order."""

    results: tuple[TableResult, ...]

    @property
    def failures(self) -> list[TableResult]:
        """The results for tables that failed to load."""
        return [result for result in self.results if result.status == "failed"]

    def summary(self) -> str:
        """Return the total, loaded and failed counts, followed by one line per failure."""
        total = len(self.results)
        failed = len(self.failures)
        error_lines = [
            f"  {result.source_table}: {result.error_text}" for result in self.failures
        ]
        return "\n".join(
            [f"{total} tables: {total - failed} loaded, {failed} failed", *error_lines]
        )

    def raise_for_failures(self) -> None:
        """Raise ``SnapshotError`` if any table failed, so the scheduler marks the run as failed."""
        if self.failures:
            raise SnapshotError(self.summary())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per table."""
        schema = """
            source_table string, target string, status string, key_columns string, split_column string,
            row_count bigint, column_count int, error_text string"""
        return create_literal_df(spark, map(astuple, self.results), schema)


def discover_loads(source: Source, tables: Sequence[SourceTable]) -> list[TableLoad]:
    """Look up each table's declared primary key and split column. Each lookup collects at most one row per table.

    A failure to read a database's metadata affects only the tables in that database.
    """
    loads: dict[SourceTable, TableLoad] = {}
    for database in dict.fromkeys(table.database for table in tables):
        database_tables = [table for table in tables if table.database == database]
        try:
            loads |= {
                load.table: load
                for load in _discover_database_loads(source, database_tables)
            }
        except Exception as error:
            loads |= {
                table: TableLoad(table, problem=error) for table in database_tables
            }
    return [loads[table] for table in tables]


def _discover_database_loads(
    source: Source, tables: Sequence[SourceTable]
) -> list[TableLoad]:
    columns_df = source.columns(tables)
    keys_df = metadata.find_primary_keys(columns_df, source.key_usage(tables)).where(
        "found_in = 'constraint'"
    )
    splits_df = metadata.choose_split_columns(columns_df)
    key_rows, split_rows = run_concurrently(
        columns_df.sparkSession, lambda df: df.collect(), [keys_df, splits_df]
    )
    keys_by_table = {row.table_name: tuple(row.key_columns) for row in key_rows}
    split_by_table = {row.table_name: row.column_name for row in split_rows}
    return [
        TableLoad(
            table, keys_by_table.get(table.table, ()), split_by_table.get(table.table)
        )
        for table in tables
    ]


def load_tables(
    source: Source,
    lake: Lake,
    loads: Sequence[TableLoad],
    loaded_at: datetime,
    on_loaded: Callable[[TableLoad, int], None] | None = None,
    max_workers: int = 4,
    audit: AuditColumns = AUDIT,
) -> SnapshotReport:
    """Overwrite the bronze table for each load. A failed table keeps its existing data and doesn't block the others.

    ``on_loaded`` is called with the load and its row count as soon as a table is written.
    """

    def load_table(load: TableLoad) -> TableResult:
        bronze_name = load.table.bronze_name
        key_columns = ",".join(load.keys) or None
        result = TableResult(
            load.table.name,
            lake.full_name(bronze_name),
            "loaded",
            key_columns,
            load.split_column,
        )
        try:
            if load.problem:
                raise load.problem
            bronze_table = lake.table(bronze_name)
            write_snapshot(
                bronze_table,
                source.read(load.table, load.split_column),
                load.keys,
                loaded_at,
                audit,
            )
            written_df = bronze_table.read()
            result = replace(
                result,
                row_count=written_df.count(),
                column_count=len(written_df.columns),
            )
            if on_loaded:
                on_loaded(load, result.row_count)
        except Exception as error:
            log.warning("Could not load %s: %s", load.table.name, error)
            return replace(
                result,
                status="failed",
                row_count=None,
                column_count=None,
                error_text=_format_error(error),
            )
        log.info(
            "Loaded %d rows of %s into %s",
            result.row_count,
            load.table.name,
            result.target,
        )
        return result

    return SnapshotReport(
        tuple(run_concurrently(lake.spark, load_table, loads, max_workers))
    )


def _format_error(error: Exception) -> str:
    """Return the exception type and message without the trailing Java stack trace."""
    message = str(error).partition("\n\tat ")[0]
    return " ".join(f"{type(error).__name__}: {message}".split())
