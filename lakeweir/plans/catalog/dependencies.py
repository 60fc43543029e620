"""Lineage reports: asset lineage from crawls, and job-to-bronze-dataset lineage from job runs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lakeweir.catalog import job_lineage, lineage
from lakeweir.sources.datasets import read_dataset

LAKE_ROOT = "/lake"
REPORT_TIME = datetime(2026, 1, 3, tzinfo=UTC)


def bronze_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entry in every run's table list to its bronze table, path and topic.

    Entries that aren't ``well_formed`` are left unresolved and must be fixed in the job's configuration.
    """
    return job_lineage.derive_bronze_names(
        read_dataset(spark, data_dir, "job_runs"), LAKE_ROOT
    )


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lineage edges from source tables through jobs to bronze datasets, based on each run's table list."""
    return job_lineage.build_job_edges(read_dataset(spark, data_dir, "job_runs"))


def bronze_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bronze dataset's freshness: its last successful load, its age, and subsequent failures."""
    return job_lineage.compute_freshness(
        read_dataset(spark, data_dir, "job_runs"), REPORT_TIME
    )


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of asset lineage, with the distance to each downstream asset."""
    return lineage.compute_transitive_closure(
        read_dataset(spark, data_dir, "asset_crawls")
    )


def lineage_removed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active assets downstream of a removed asset, each with its nearest removed ancestor."""
    return lineage.find_impacted_assets(read_dataset(spark, data_dir, "asset_crawls"))


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets into connected components of the lineage graph, each of which can be migrated independently."""
    return lineage.find_connected_components(
        read_dataset(spark, data_dir, "asset_crawls")
    )


def lineage_build_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topological build levels: each level depends only on lower ones, and cycles block downstream assets."""
    return lineage.compute_build_levels(read_dataset(spark, data_dir, "asset_crawls"))
