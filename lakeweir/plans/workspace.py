"""Scratch storage for plans: each call gets a new lake in the cluster's shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeweir.sources.datasets import stream_dataset
from lakeweir.sources.lake import Lake
from lakeweir.sources.scratch import new_folder
from lakeweir.streaming.runner import BatchHandler, run_batches

CATALOG = "lake"


def new_lake(spark: SparkSession) -> Lake:
    """Create an empty lake of path-based tables, isolating plans from real catalog tables."""
    return Lake(spark, CATALOG, new_folder(spark, "lake"), use_catalog=False)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to table ``name`` in a new lake in a single commit, and read the table back."""
    table = new_lake(rows.sparkSession).table(name)
    table.replace(rows)
    return table.read()


def run_stream_to_completion(
    lake: Lake, data_dir: str, dataset: str, batch_handler: BatchHandler
) -> None:
    """Stream a dataset through ``batch_handler`` in bounded micro-batches, with a checkpoint in the lake."""
    run_batches(
        stream_dataset(lake.spark, data_dir, dataset),
        lake.checkpoint(dataset),
        batch_handler,
    )
