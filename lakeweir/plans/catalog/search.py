"""Plans that build and query the catalog's search indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeweir.catalog import combined_search, grams, terms, typeahead
from lakeweir.catalog.assets import get_latest_assets
from lakeweir.plans import workspace
from lakeweir.session import run_concurrently
from lakeweir.sources.datasets import read_dataset
from lakeweir.streaming.gram_index import NgramIndexer

NGRAM_QUERIES = (
    "ship",
    "refund ledger",
    "Order",
    "ware-house",
    "주문",
    "고객 정산",
    "x",
)
TERM_QUERIES = (
    "Refunded orders",
    "stg ledgers",
    "customer acquisition cost",
    "CAFÉ",
    "주문",
    "the",
)
CATALOG_QUERIES = (
    "store svc order daily",
    "Mart_Customer",
    "gold.dim calendar",
    "refund ledger",
    "ware",
    "고객 정산",
    "x",
)
TYPEAHEAD_QUERIES = (
    "s",
    "svc_ord",
    "STORE.Mart_c",
    "store s",
    "store loc",
    "local.store.svc",
    "order_gold.dim",
    "daily cus",
    "Résu",
    "주",
    "zzz",
    ".",
)
MAX_HITS = 10

_QUALIFIED_NAME = "concat_ws('.', database_name, table_name)"


def search_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the n-gram index of asset and field descriptions, and return its postings."""
    index = workspace.new_lake(spark).table(grams.INDEX_TABLE)
    grams.rebuild_index(index, read_dataset(spark, data_dir, "asset_crawls"))
    return index.read()


def ngram_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten assets for each sample query, matching on character bigrams and trigrams.

    This matches partial words, and works for scripts that don't put spaces between words.
    """
    return grams.search_texts(
        _read_latest_assets(spark, data_dir, "description"),
        "description",
        NGRAM_QUERIES,
        MAX_HITS,
    )


def ngram_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming n-gram indexer over all crawls, and return each n-gram's frequency in the final index."""
    lake = workspace.new_lake(spark)
    indexer = NgramIndexer(lake)
    workspace.run_stream_to_completion(
        lake, data_dir, "asset_crawls", indexer.apply_batch
    )
    return indexer.gram_totals()


def term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term index of descriptions, normalizing case, accents and synonyms."""
    postings = terms.build_term_postings(
        _read_latest_assets(spark, data_dir, "description"),
        ["urn"],
        "description",
        terms.PLAIN,
    )
    return workspace.stored(terms.with_asset_counts(postings), "catalog.term_index")


def term_index_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term index of names, URNs and descriptions, with stemming and multi-word synonyms.

    Returns one row per term, asset and field, with the number of assets that contain the term.
    """
    fields = _read_latest_assets(
        spark, data_dir, "database_name", "table_name", "description"
    ).selectExpr(
        "urn",
        f"stack(3, 'name', {_QUALIFIED_NAME}, 'urn', urn, 'description', description) AS (field, text)",
    )
    postings = terms.build_term_postings(
        fields, ["urn", "field"], "text", terms.STEMMED
    )
    return workspace.stored(
        terms.with_asset_counts(postings), "catalog.stemmed_term_index"
    )


def term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the stemmed index by whole terms, using its analyzer, and return the top ten hits per query."""
    return terms.search(
        term_index_stemmed(spark, data_dir), TERM_QUERIES, terms.STEMMED, MAX_HITS
    )


def name_part_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index table names by their word and number parts, so that ``orderitems`` and ``2`` match ``order_items2``."""
    postings = terms.build_term_postings(
        _read_latest_assets(spark, data_dir, "table_name"),
        ["urn"],
        "table_name",
        terms.NAME_PARTS,
    )
    return workspace.stored(postings, "catalog.name_part_index")


def shingle_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the phrase index of ``database.table`` names from shingles of two to four words."""
    return workspace.stored(
        terms.build_shingle_postings(_read_asset_names(spark, data_dir), "name"),
        "catalog.shingle_index",
    )


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the phrase and n-gram indexes, and run the sample queries against both, ranking phrase hits first."""
    indexes = run_concurrently(
        spark,
        lambda build_index: build_index(spark, data_dir),
        [shingle_index, search_reindex],
    )
    return combined_search.search(*indexes, CATALOG_QUERIES, MAX_HITS)


def name_typeahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the words of ``database.table`` names, and return the top ten suggestions for each sample prefix query."""
    index = workspace.stored(
        typeahead.build_word_postings(_read_asset_names(spark, data_dir)),
        typeahead.INDEX_TABLE,
    )
    return typeahead.suggest(index, TYPEAHEAD_QUERIES, MAX_HITS)


def _read_asset_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_latest_assets(
        spark, data_dir, "database_name", "table_name"
    ).selectExpr("urn", f"{_QUALIFIED_NAME} AS name")


def _read_latest_assets(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return get_latest_assets(read_dataset(spark, data_dir, "asset_crawls"), *columns)
