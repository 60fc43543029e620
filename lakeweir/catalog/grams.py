"""Partial-word search with character n-grams, which need no dictionary and so work in any writing system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.catalog.assets import get_latest_assets
from lakeweir.functions.columns import quoted
from lakeweir.functions.text import character_grams
from lakeweir.operators.projection import evaluate_once, repartition_by_keys
from lakeweir.operators.ranking import top_n_per_group
from lakeweir.sources.table import Table

GRAM_SIZES = (2, 3)
INDEX_TABLE = "catalog.gram_index"


def explode_grams(
    documents: DataFrame, id_columns: Sequence[str], text_column: str
) -> DataFrame:
    """Return one row per n-gram occurrence in ``text_column``, with the ``gram`` and the document's ``id_columns``."""
    return documents.select(
        F.explode(character_grams(text_column, GRAM_SIZES)).alias("gram"), *id_columns
    )


def build_gram_postings(
    documents: DataFrame, id_columns: Sequence[str], text_column: str
) -> DataFrame:
    """Count the ``occurrences`` of each n-gram in each document.

    Repartitioning the documents first avoids shuffling their n-grams, which are about 100 times more numerous.
    """
    grams = explode_grams(
        repartition_by_keys(documents.where(F.isnotnull(text_column)), *id_columns),
        id_columns,
        text_column,
    )
    return grams.groupBy("gram", *id_columns).agg(F.count("*").alias("occurrences"))


def rebuild_index(index: Table, crawls: DataFrame) -> None:
    """Index every asset's latest ``description`` and ``field_descriptions``.

    The index is written as a new table version and the previous version is retained. Readers switch only
    once the write completes. Files are sorted by n-gram, so a search can skip most of their pages.
    """
    fields = get_latest_assets(crawls, "description", "field_descriptions").selectExpr(
        "urn",
        """stack(2, 'description', description,
                    'field_descriptions', array_join(field_descriptions, ' ')) AS (field, text)""",
    )
    index.replace(
        build_gram_postings(fields, ["urn", "field"], "text").sortWithinPartitions(
            "gram"
        )
    )


def search(postings: DataFrame, queries: Sequence[str], hits: int) -> DataFrame:
    """Return the top ``hits`` assets for each query, ranked by the number of distinct matching n-grams, then by URN.

    The n-gram filter is pushed down to the scan of the stored ``postings``.
    """
    [[query_grams]] = (
        postings.sparkSession.range(1)
        .select(F.flatten(_analyze_queries(queries)["grams"]))
        .collect()
    )
    matches = (
        postings.where(F.col("gram").isin(query_grams))
        .groupBy("urn")
        .agg(F.collect_set("gram").alias("found"))
    )
    return _rank_top_hits(
        matches, queries, hits, has_gram="array_contains(found, gram)"
    )


def search_texts(
    assets: DataFrame, text_column: str, queries: Sequence[str], hits: int
) -> DataFrame:
    """Scan ``text_column`` directly, returning the same results as ``search`` without building an index.

    N-grams contain only letters and digits, so a substring match is equivalent to an n-gram match.
    """
    return _rank_top_hits(
        assets, queries, hits, has_gram=f"contains({quoted(text_column)}, gram)"
    )


def _rank_top_hits(
    assets: DataFrame, queries: Sequence[str], hits: int, has_gram: str
) -> DataFrame:
    pairs = assets.select("*", F.inline(_analyze_queries(queries))).selectExpr(
        "*", "size(grams) AS query_grams"
    )
    scored = evaluate_once(
        pairs, matched_grams=F.expr(f"size(filter(grams, gram -> {has_gram}))")
    )
    candidates = scored.where("matched_grams > 0").select(
        "query_text", "urn", "matched_grams", "query_grams"
    )
    ranked = top_n_per_group(
        candidates, ["query_text"], [F.desc("matched_grams"), "urn"], hits
    )
    return ranked.select("query_text", "rank_no", "urn", "matched_grams", "query_grams")


def _analyze_queries(queries: Sequence[str]) -> Column:
    """Return a constant array pairing each distinct ``query_text`` with its distinct ``grams``."""
    query_literals = [F.lit(query) for query in dict.fromkeys(queries)]
    pairs = [
        F.struct(text, F.array_distinct(character_grams(text, GRAM_SIZES)))
        for text in query_literals
    ]
    return F.array(*pairs).cast(
        "array<struct<query_text: string, grams: array<string>>>"
    )
