"""Typeahead suggestions for asset names: the last query word matches by prefix, and earlier words match exactly."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import typed_literal
from lakeweir.functions.text import WORD_CHARACTERS, with_normalized_text
from lakeweir.operators.ranking import top_n_per_group
from lakeweir.sources.scratch import create_literal_df

INDEX_TABLE = "catalog.name_word_index"
MAX_PHRASE_WORDS = 4

_QUERY_WORDS_TYPE = (
    "array<struct<query_text: string, query_words: int, number: int, typed: string>>"
)


def build_word_postings(assets: DataFrame) -> DataFrame:
    """Return ``(word, urn, place, name)`` for each word in each ``name``, sorted for data skipping by prefix."""
    words = _with_words(assets.select("urn", "name"), "name").select(
        "*", F.posexplode("words").alias("place", "word")
    )
    return words.select("word", "urn", "place", "name").sortWithinPartitions("word")


def suggest(postings: DataFrame, queries: Sequence[str], hits: int) -> DataFrame:
    """For each query, return the top ``hits`` assets whose name matches every query word.

    Assets are ranked by ``run_words`` (the length of the longest phrase match), then by shortest name, then by
    URN. The word and prefix filters are pushed down to the scan of the stored ``postings``.
    """
    query_df = create_literal_df(
        postings.sparkSession, zip(set(queries)), "query_text string"
    )
    query_tokens = [
        {
            "query_text": text,
            "query_words": len(words),
            "number": position,
            "typed": query_word,
        }
        for text, words in _with_words(query_df, "query_text").collect()
        for position, query_word in enumerate(words, 1)
    ]
    word = F.col("word")
    prefix_filters = [
        word.startswith(token["typed"])
        for token in query_tokens
        if token["number"] == token["query_words"]
    ]
    candidates = postings.where(
        reduce(
            operator.or_,
            prefix_filters,
            word.isin([token["typed"] for token in query_tokens]),
        )
    )
    matching_tokens = F.filter(
        typed_literal(query_tokens, _QUERY_WORDS_TYPE),
        lambda token: (word == token.typed)
        | (token.number == token.query_words) & word.startswith(token.typed),
    )
    matches = (
        candidates.select("urn", "name", "place", F.inline(matching_tokens))
        .groupBy("query_text", "query_words", "urn", "name")
        .agg(
            F.expr("collect_set(array(number, place)) AS fits"),
            F.expr("size(collect_set(number)) AS fitted"),
        )
    )
    offset_checks = [
        f"array_contains(fits, array(fit[0] + {offset}, fit[1] + {offset}))"
        for offset in range(1, MAX_PHRASE_WORDS)
    ]
    phrase_length_expr = (
        f"int(array_position(array({', '.join(offset_checks)}, false), false))"
    )
    scored = matches.where("fitted = query_words").selectExpr(
        "query_text",
        "urn",
        "name",
        f"array_max(transform(fits, fit -> {phrase_length_expr})) AS run_words",
    )
    ranked = top_n_per_group(
        scored,
        ["query_text"],
        [F.desc("run_words"), F.char_length("name"), "urn"],
        hits,
    )
    return ranked.select("query_text", "rank_no", "urn", "name", "run_words")


def _with_words(df: DataFrame, text_column: str) -> DataFrame:
    words = F.regexp_extract_all("words", F.lit(f"[{WORD_CHARACTERS}_-]+"), 0)
    return with_normalized_text(df, "words", text_column).withColumn("words", words)
