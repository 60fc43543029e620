"""Combined search over names, descriptions and column descriptions, using only the phrase and n-gram indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.catalog.grams import explode_grams
from lakeweir.catalog.terms import build_shingle_postings
from lakeweir.functions.columns import map_lookup
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.ranking import top_n_per_group
from lakeweir.sources.scratch import create_literal_df


def search(
    phrase_index: DataFrame, gram_index: DataFrame, queries: Sequence[str], hits: int
) -> DataFrame:
    """Return the top ``hits`` assets for each query, along with its ``total_hits`` count.

    Assets are ranked by ``phrase_words`` (the length of the longest query phrase in the name), then by the number of
    distinct query n-grams in their descriptions, then by URN. Only n-gram matching is case- and accent-sensitive.
    """
    query_rows = [(query, query) for query in set(queries)]
    query_df = create_literal_df(
        phrase_index.sparkSession, query_rows, "urn string, text string"
    )
    phrase_postings = _get_query_postings(
        phrase_index, build_shingle_postings(query_df, "text"), "shingle"
    )
    gram_postings = _get_query_postings(
        gram_index, explode_grams(query_df, ["urn"], "text"), "gram"
    )
    matches = (
        phrase_postings.unionByName(gram_postings, allowMissingColumns=True)
        .groupBy("query_text", "urn")
        .agg(
            F.expr("coalesce(max(word_count), 0) AS phrase_words"),
            F.expr("size(collect_set(gram)) AS matched_grams"),
            F.expr("int(count_if(field = 'description')) AS description_grams"),
            F.expr("int(count_if(field = 'field_descriptions')) AS field_grams"),
        )
    )
    ranked = top_n_per_group(
        matches,
        ["query_text"],
        [F.desc("phrase_words"), F.desc("matched_grams"), "urn"],
        hits,
    )
    totals = matches.groupBy("query_text").agg(F.count("*").alias("total_hits"))
    return lookup_join(ranked, totals, ["query_text"]).select(
        "query_text", "rank_no", *matches.columns[1:], "total_hits"
    )


def _get_query_postings(
    index: DataFrame, query_terms: DataFrame, term_column: str
) -> DataFrame:
    """Return the matching postings for each ``query_text``. The term filter is pushed down to the index scan."""
    queries_by_term = dict(
        query_terms.groupBy(term_column).agg(F.collect_set("urn")).collect()
    )
    queries = F.explode(map_lookup(queries_by_term, term_column, "array<string>"))
    return index.where(F.col(term_column).isin(list(queries_by_term))).withColumn(
        "query_text", queries
    )
