"""Term and phrase search, using normalized terms from descriptions and word shingles from names."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import map_lookup
from lakeweir.functions.stemming import stem
from lakeweir.functions.text import (
    WORD_CHARACTERS,
    shingles,
    remove_quotes,
    with_normalized_text,
    with_name_words,
)
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.projection import evaluate_once, repartition_by_keys
from lakeweir.operators.ranking import top_n_per_group
from lakeweir.sources.scratch import create_literal_df, materialize

# The catalog's vocabulary: synonyms, abbreviation expansions and stop words.
EQUIVALENT_WORDS = (
    ("stg", "staging"),
    ("dev", "development"),
    ("prod", "production"),
    ("glue", "athena"),
    ("s3", "s_3"),
)
EXPANSIONS = {"cac": ("customer", "acquisition", "cost"), "bigquery": ("big", "query")}
PHRASE_SYNONYMS = {
    "customer acquisition cost": ("cac",),
    "big query": ("bigquery",),
    "data platform": ("dataplatform",),
    "dataplatform": ("data", "platform"),
}
STOP_WORDS = tuple(
    "urn and are but for into not such that the their then there these they this was will with".split()
)
UNSTEMMED_WORDS = ("customer", "staging", "production", "hive", "bigquery", "query")


@dataclass(frozen=True)
class TermAnalyzer:
    """Configuration for analyzing text into search terms.

    Normalized text is split into tokens of letters, digits, ``_`` and ``-``. Each token is emitted with its subwords;
    ``word_parts`` also emits its letter and digit sequences and its concatenated subwords. ``synonyms`` then expand
    words and phrases in a single pass. Stop words are removed, ``overrides`` replace terms and exempt them from
    ``stemming``, and finally terms shorter than ``min_length`` are dropped.
    """

    synonyms: Mapping[str, Sequence[str]]
    overrides: Mapping[str, str]
    stop_words: Sequence[str] = STOP_WORDS
    word_parts: bool = False
    stemming: bool = False
    min_length: int = 3


PLAIN = TermAnalyzer(
    synonyms={
        word: (synonym,)
        for pair in EQUIVALENT_WORDS
        for word, synonym in (pair, pair[::-1])
    }
    | EXPANSIONS,
    overrides={"customers": "customer"},
)
STEMMED = TermAnalyzer(
    synonyms={**PLAIN.synonyms, **PHRASE_SYNONYMS},
    overrides={**PLAIN.overrides, **{word: word for word in UNSTEMMED_WORDS}},
    stemming=True,
)
NAME_PARTS = TermAnalyzer(
    synonyms={}, overrides={}, stop_words=(), word_parts=True, min_length=1
)


def build_term_postings(
    documents: DataFrame,
    id_columns: Sequence[str],
    text_column: str,
    analyzer: TermAnalyzer,
) -> DataFrame:
    """Return one row per distinct ``term`` in each document, with the document's ``id_columns``."""
    texts = with_normalized_text(
        documents.where(F.isnotnull(text_column)), "folded", text_column
    ).select(*id_columns, "folded")
    normalized = evaluate_once(
        repartition_by_keys(texts, *id_columns), folded=remove_quotes("folded")
    )
    tokenized = evaluate_once(
        normalized, words=_tokenize("folded", analyzer.word_parts)
    )
    words = tokenized.select(
        *id_columns,
        F.explode(_expand_synonyms("words", "folded", analyzer.synonyms)).alias("word"),
    )
    words = words.where(~F.col("word").isin(*analyzer.stop_words))

    override = map_lookup(analyzer.overrides, "word")
    if analyzer.stemming:
        # Stemming is expensive and words repeat, so stem each distinct word only once.
        words = materialize(words)
        vocabulary = (
            words.select("word")
            .distinct()
            .withColumn("term", F.coalesce(override, stem("word")))
        )
        terms = lookup_join(words, vocabulary, ["word"])
    else:
        terms = words.withColumn("term", F.coalesce(override, "word"))
    return (
        terms.where(F.char_length("term") >= analyzer.min_length)
        .select("term", *id_columns)
        .distinct()
    )


def with_asset_counts(postings: DataFrame) -> DataFrame:
    """Add ``assets_with_term``, the document frequency that search uses to favor rare terms."""
    stored = materialize(postings)
    return lookup_join(
        stored,
        stored.groupBy("term").agg(F.count_distinct("urn").alias("assets_with_term")),
        ["term"],
    )


def search(
    index: DataFrame, queries: Sequence[str], analyzer: TermAnalyzer, hits: int
) -> DataFrame:
    """Return the top ``hits`` assets for each query, ranked by ``matched_terms``, then by term rarity, then by URN.

    ``index`` must include asset counts and be built with the same analyzer.
    """
    query_df = create_literal_df(
        index.sparkSession, zip(set(queries)), "query_text string"
    )
    query_terms = build_term_postings(
        query_df.withColumn("text", F.col("query_text")),
        ["query_text"],
        "text",
        analyzer,
    )
    queries_by_term = query_terms.groupBy("term").agg(
        F.collect_list("query_text").alias("queries")
    )
    scored = (
        lookup_join(index, queries_by_term, ["term"])
        .selectExpr("explode(queries) AS query_text", "urn", "term", "assets_with_term")
        .distinct()
        .groupBy("query_text", "urn")
        .agg(
            F.count("*").alias("matched_terms"),
            F.sum("assets_with_term").alias("commonness"),
        )
    )
    ranked = top_n_per_group(
        scored, ["query_text"], [F.desc("matched_terms"), "commonness", "urn"], hits
    )
    return ranked.select("query_text", "rank_no", "urn", "matched_terms")


def build_shingle_postings(
    assets: DataFrame, name_column: str, sizes: Sequence[int] = (2, 3, 4)
) -> DataFrame:
    """Count the occurrences of each word shingle in each asset's ``name_column``, for phrase search."""
    tokenized = evaluate_once(
        with_name_words(assets, name_column), words=F.col("words")
    )
    shingles_by_size = F.create_map(
        *[expr for size in sizes for expr in (F.lit(size), shingles("words", size))]
    )
    shingle_arrays = tokenized.select(
        "urn", F.explode(shingles_by_size).alias("word_count", "runs")
    )
    exploded = shingle_arrays.select(
        F.explode("runs").alias("shingle"), "urn", "word_count"
    )
    postings = exploded.groupBy("shingle", "urn", "word_count").agg(
        F.count("*").alias("occurrences")
    )
    return postings.sortWithinPartitions("shingle")


def _tokenize(text_column: str, word_parts: bool) -> Column:
    rules = [
        (text_column, f"[{WORD_CHARACTERS}_-]+"),
        (text_column, f"[{WORD_CHARACTERS}]+"),
    ]
    if word_parts:
        rules += [
            (text_column, r"\p{L}+|\p{Nd}+"),
            (F.translate(text_column, "_-", ""), r"\p{L}+"),
        ]
    return F.array_distinct(
        F.concat(
            *[
                F.regexp_extract_all(source, F.lit(pattern), 0)
                for source, pattern in rules
            ]
        )
    )


def _expand_synonyms(
    words_column: str, text_column: str, synonyms: Mapping[str, Sequence[str]]
) -> Column:
    def phrase_pattern(phrase: str) -> str:
        pattern = r"[\s_-]+".join(map(re.escape, phrase.split()))
        return f"(?<![{WORD_CHARACTERS}]){pattern}(?![{WORD_CHARACTERS}])"

    phrases = [
        F.when(F.regexp_like(text_column, F.lit(phrase_pattern(key))), key)
        for key in synonyms
        if " " in key
    ]
    expansions = F.transform(
        F.concat(words_column, F.array(*phrases)),
        lambda term: map_lookup(synonyms, term, "array<string>"),
    )
    return F.array_union(words_column, F.flatten(F.array_compact(expansions)))
