"""Data lake tables, named ``<catalog>.<namespace>.<table>`` and stored at ``<root>/<namespace>/<table>``."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from lakeweir.sources.catalog_table import CatalogTable
from lakeweir.sources.folder_table import FolderTable
from lakeweir.sources.table import Table

ICEBERG_CATALOG_TYPES = ("glue", "hadoop", "hive", "rest")


class Lake:
    """Resolves table names to Iceberg tables if ``catalog`` is configured in the session, else to Parquet directories.

    If ``use_catalog`` is false, tables always resolve to Parquet directories.
    """

    def __init__(
        self, spark: SparkSession, catalog: str, root: str, use_catalog: bool = True
    ) -> None:
        if not re.fullmatch(r"\w+", catalog):
            raise ValueError(
                f"A catalog name consists of letters, digits and underscores, unlike {catalog!r}"
            )
        if not root.strip("/ "):
            raise ValueError("The lake needs a root folder")
        self.spark = spark
        self.catalog = catalog
        self.root = root.rstrip("/")
        self._is_iceberg = use_catalog and bool(
            spark.conf.get(f"spark.sql.catalog.{catalog}", None)
        )

    def checkpoint(self, job_name: str) -> str:
        """Return the default checkpoint location of a streaming job that writes to this lake."""
        return f"{self.root}/checkpoints/{job_name}"

    def full_name(self, name: str) -> str:
        """Qualify ``<namespace>.<table>`` with the catalog name."""
        return f"{self.catalog}.{name}"

    def table(self, name: str) -> Table:
        """Return the table ``<namespace>.<table>``. The table and namespace are created on first write if needed."""
        if not re.fullmatch(r"[^./]+\.[^./]+", name):
            raise ValueError(
                f"A lake table is named <namespace>.<table>, unlike {name!r}"
            )
        namespace, table = name.split(".")
        location = f"{self.root}/{namespace}/{table}"
        if self._is_iceberg:
            return CatalogTable(
                self.spark, (self.catalog, namespace, table), "iceberg", location
            )
        return FolderTable(self.spark, location)


def iceberg_catalog_config(
    catalog: str,
    catalog_type: str,
    warehouse: str,
    options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Return the Spark configuration for an Iceberg catalog. ``options`` are catalog properties, such as ``uri``."""
    if catalog_type not in ICEBERG_CATALOG_TYPES:
        raise ValueError(
            f"The catalog type is one of {ICEBERG_CATALOG_TYPES}, not {catalog_type!r}"
        )
    properties = {"type": catalog_type, "warehouse": warehouse, **(options or {})}
    if catalog_type == "rest" and "uri" not in properties:
        raise ValueError("A REST catalog needs the option 'uri'")
    prefix = f"spark.sql.catalog.{catalog}"
    return {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        prefix: "org.apache.iceberg.spark.SparkCatalog",
        **{f"{prefix}.{name}": value for name, value in properties.items()},
    }
