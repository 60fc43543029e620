"""Column-level lineage from source tables to the bronze tables loaded from them."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame

from lakeweir.functions.names import DATASET_SCHEME
from lakeweir.ingest.bronze import AUDIT, AuditColumns, get_source_schema
from lakeweir.ingest.snapshot import TableLoad
from lakeweir.sources.lake import Lake
from lakeweir.sources.scratch import create_literal_df

LINEAGE_TABLE = "lineage.bronze_columns"
_SCHEMA = """
    dataset_uri string, job_name string, source_table string, rows_written bigint,
    edges array<struct<source_column: string, target_column: string, derivation: string>>"""


class ColumnLineage:
    """The lake's lineage table. It has one row per dataset, so a reload also removes lineage for dropped columns."""

    def __init__(self, lake: Lake, job_name: str, audit: AuditColumns = AUDIT) -> None:
        self.lake = lake
        self.job_name = job_name
        self.audit = audit
        self._table = lake.table(LINEAGE_TABLE)
        self._one_writer = Lock()

    def record(self, load: TableLoad, rows_written: int) -> None:
        """Upsert the lineage of a newly loaded table. Intended as the snapshot job's ``on_loaded`` callback."""
        name = load.table.bronze_name
        edges = [
            (column, column, "copied")
            for column in get_source_schema(self.lake.table(name), self.audit).names
        ]
        edges += [(key, self.audit.row_key, "hashed") for key in load.keys]
        row = (
            DATASET_SCHEME + self.lake.full_name(name),
            self.job_name,
            load.table.name,
            rows_written,
            edges,
        )
        with self._one_writer:
            self._table.merge(
                create_literal_df(self.lake.spark, [row], _SCHEMA), ["dataset_uri"]
            )

    def read(self) -> DataFrame:
        """Return one row per lineage edge from a source column to a target column."""
        edges_df = self._table.read().selectExpr("*", "inline(edges)")
        return edges_df.select(
            "job_name",
            "source_table",
            "source_column",
            "dataset_uri",
            "target_column",
            "derivation",
            "rows_written",
        )
