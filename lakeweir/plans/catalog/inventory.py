"""Catalog inventory reports: ingested assets, stale assets, folders and table sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeweir.catalog import assets
from lakeweir.catalog.assets import NamePatterns, PlatformFilter
from lakeweir.operators.projection import union_all
from lakeweir.plans import store, workspace
from lakeweir.sources.datasets import dataset_path, read_dataset

PLATFORM_FILTERS = {
    "mysql": PlatformFilter(
        databases=NamePatterns(allow=("store$", "analytics$"), deny=("test$", "dev_")),
        tables=NamePatterns(
            allow=("store.svc_", "store.mart_", "analytics."),
            deny=(".*_backup", ".*_temp"),
        ),
    ),
    "glue": PlatformFilter(
        databases=NamePatterns(allow=(".*_gold",)),
        tables=NamePatterns(deny=(".*__dbt_tmp$",)),
    ),
}
PROFILED_DATASETS = (*store.EXPORTS.values(), "change_records")


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the asset catalog from all crawls, and return it with one row per recipe and asset.

    Only assets that pass their platform's filter are ingested. Those missing from a later crawl are marked ``removed``.
    """
    catalog = assets.AssetCatalog(workspace.new_lake(spark), PLATFORM_FILTERS)
    catalog.ingest(read_dataset(spark, data_dir, "asset_crawls"))
    return catalog.entries.read()


def stale_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each time an asset went missing from a recipe's crawls and when, if ever, it reappeared."""
    return assets.find_stale_assets(read_dataset(spark, data_dir, "asset_crawls"))


def path_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's browse tree as one row per folder, with its asset counts."""
    return assets.count_assets_by_folder(
        assets.get_latest_assets(
            read_dataset(spark, data_dir, "asset_crawls"), "browse_path"
        )
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored snapshots and change log: row count, column count and size in bytes."""
    return union_all(
        assets.profile_table(spark, name, dataset_path(data_dir, name))
        for name in PROFILED_DATASETS
    )
