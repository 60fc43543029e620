"""Character n-gram index of asset descriptions, updated incrementally as crawls arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.catalog.assets import CRAWL_ORDER_COLUMNS, get_latest_assets
from lakeweir.catalog.grams import explode_grams
from lakeweir.operators.joins import broadcast_if_small
from lakeweir.operators.projection import repartition_by_keys
from lakeweir.sources.lake import Lake
from lakeweir.sources.table import DELETED, KEY_BUCKETS, partition_by_bucket
from lakeweir.streaming.runner import cached


class NgramIndexer:
    """Indexes each asset's latest description, updating only the postings that change.

    The indexed text is stored alongside the postings. Stale n-grams are recomputed from it, so the
    much larger postings table is never queried by asset. Both tables are hash-partitioned by asset.
    """

    def __init__(self, lake: Lake, num_buckets: int = KEY_BUCKETS) -> None:
        self._bucket = partition_by_bucket("urn", num_buckets)
        self.postings = lake.table("catalog.description_grams")
        self._texts = lake.table("catalog.indexed_descriptions")

    def apply_batch(self, crawls_df: DataFrame, batch_name: str) -> None:
        """Merge postings before texts, so that a replay after a failure between the two computes the same changes."""
        with cached(self._newer_rows(crawls_df)) as updates_df:
            self.postings.merge(
                _compute_posting_changes(updates_df), ["gram", "urn"], self._bucket
            )
            self._texts.merge(updates_df.drop("indexed"), ["urn"], self._bucket)

    def gram_totals(self) -> DataFrame:
        """Return the number of ``assets`` containing each n-gram, and its total ``occurrences``."""
        per_gram = self.postings.read().groupBy("gram")
        return per_gram.agg(
            F.count("*").alias("assets"), F.sum("occurrences").alias("occurrences")
        )

    def _newer_rows(self, crawls_df: DataFrame) -> DataFrame:
        """Return the batch rows that are newer than the indexed version, with the previous text as ``indexed``."""
        latest_df = get_latest_assets(crawls_df, *CRAWL_ORDER_COLUMNS, "description")
        if not self._texts.exists():
            return latest_df.selectExpr("*", "string(NULL) AS indexed")
        crawl_order = F.struct(*CRAWL_ORDER_COLUMNS)
        matched_df = self._texts.read().join(
            broadcast_if_small(crawls_df.select("urn").distinct()), "urn", "left_semi"
        )
        indexed_df = matched_df.select(
            "urn",
            crawl_order.alias("indexed_crawl"),
            F.col("description").alias("indexed"),
        )
        is_newer = F.isnull("indexed_crawl") | (crawl_order > F.col("indexed_crawl"))
        return (
            latest_df.join(indexed_df, "urn", "left")
            .where(is_newer)
            .drop("indexed_crawl")
        )


def _compute_posting_changes(updates_df: DataFrame) -> DataFrame:
    changed_df = repartition_by_keys(
        updates_df.where("NOT description <=> indexed"), "urn"
    )
    texts_df = changed_df.selectExpr(
        "urn", "stack(2, true, description, false, indexed) AS (is_new, text)"
    )
    counts_df = (
        explode_grams(texts_df, ["urn", "is_new"], "text")
        .groupBy("gram", "urn")
        .agg(
            F.expr("count_if(is_new) AS occurrences"),
            F.expr("count_if(NOT is_new) AS indexed"),
        )
    )
    return (
        counts_df.where("occurrences <> indexed")
        .drop("indexed")
        .withColumn(DELETED, F.col("occurrences") == 0)
    )
