"""Bronze dataset names, job lineage and freshness, derived from scheduler runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.clock import SECONDS_PER_HOUR, seconds_between
from lakeweir.functions.columns import ColumnOrName
from lakeweir.functions.names import (
    DATASET_SCHEME,
    entry_bronze_name,
    has_name_parts,
    split_table_list,
)
from lakeweir.operators.joins import lookup_join
from lakeweir.sources.scratch import save


def derive_bronze_names(runs: DataFrame, lake_root: str) -> DataFrame:
    """Expand every run's table list into targets, locations and topics; these are null for a malformed entry."""
    entries = runs.select(
        "*", F.posexplode(split_table_list("table_list")).alias("place", "source_table")
    )
    name_exprs = {
        "target": _dataset_name("source_table"),
        "location": F.concat(
            F.lit(f"{lake_root}/"), entry_bronze_name("source_table", separator="/")
        ),
        "topic": F.concat("topic_prefix", F.lit("."), "source_table"),
    }
    return entries.withColumn(
        "well_formed", has_name_parts("source_table", 2, 3)
    ).select(
        "run_id",
        F.expr("place + 1 AS entry_no"),
        "source_table",
        "well_formed",
        *[
            F.when(F.col("well_formed"), expr).alias(name)
            for name, expr in name_exprs.items()
        ],
    )


def build_job_edges(runs: DataFrame) -> DataFrame:
    """Return one lineage edge per job, source table and dataset, with its run count and latest start time."""
    loads = _filter_runs_with_catalog(runs).withColumn(
        "source_table", F.explode(F.array_distinct(_loaded_tables()))
    )
    edges = loads.groupBy(
        "dag_id", "source_table", _dataset_name("source_table").alias("dataset")
    ).agg(F.count("*").alias("runs"), F.max("started_at").alias("last_started"))
    uri = F.concat(F.lit(DATASET_SCHEME), "dataset").alias("dataset_uri")
    return edges.select(
        "dag_id", "source_table", "dataset", uri, "runs", "last_started"
    )


def compute_freshness(runs: DataFrame, now: datetime) -> DataFrame:
    """Return each dataset's last successful load time, its age in hours, and the number of failed loads since."""
    datasets = F.array_distinct(
        F.transform(_loaded_tables(), lambda source_table: _dataset_name(source_table))
    )
    loads = _filter_runs_with_catalog(runs).select(
        "dag_id", "run_state", "ended_at", F.explode(datasets).alias("dataset")
    )
    load_stats = save(
        loads.groupBy("dataset").agg(
            F.expr("count(DISTINCT dag_id) AS jobs"),
            F.expr("max(IF(run_state = 'success', ended_at, NULL)) AS last_loaded"),
        )
    )
    failures = (
        lookup_join(
            loads.where("run_state = 'failed' AND ended_at IS NOT NULL"),
            load_stats,
            ["dataset"],
        )
        .where("last_loaded IS NULL OR ended_at > last_loaded")
        .groupBy("dataset")
        .agg(F.count("*").alias("failures"))
    )
    return load_stats.rows.join(failures, "dataset", "left").select(
        *load_stats.rows.columns,
        (seconds_between("last_loaded", F.lit(now)) / SECONDS_PER_HOUR).alias(
            "age_hours"
        ),
        F.zeroifnull("failures").alias("failures_since"),
    )


def _filter_runs_with_catalog(runs: DataFrame) -> DataFrame:
    return runs.where("catalog_name IS NOT NULL")


def _loaded_tables() -> Column:
    """Return the ``table_list`` entries of the form ``database.table``. Lineage is only declared for these."""
    return F.filter(
        split_table_list("table_list"), lambda entry: has_name_parts(entry, 2, 2)
    )


def _dataset_name(source_table: ColumnOrName) -> Column:
    return F.concat("catalog_name", F.lit("."), entry_bronze_name(source_table))
