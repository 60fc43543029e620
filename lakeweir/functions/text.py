"""Text normalization and tokenization for the search indexes."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import ColumnOrName

WORD_CHARACTERS = r"\p{L}\p{Nd}"
# Split names on this punctuation, on whitespace, and on a hyphen that follows a non-whitespace character.
NAME_DELIMITERS = r"[(),./:_\s]|(?<=\S)-"


def character_grams(text: ColumnOrName, sizes: Sequence[int]) -> Column:
    """Return all overlapping character n-grams of the given ``sizes`` within alphanumeric tokens, keeping duplicates.

    A lookahead captures the n-gram at each position, so the cost stays linear regardless of word length.
    """
    return F.concat(
        *[
            F.regexp_extract_all(text, F.lit(f"(?=([{WORD_CHARACTERS}]{{{size}}}))"), 1)
            for size in sizes
        ]
    )


def with_normalized_text(
    df: DataFrame, output_col: str, text: ColumnOrName
) -> DataFrame:
    """Add ``text`` as ``output_col``, lowercased and without accents (NFD, remove U+0300 to U+036F, then NFC).

    Spark has no Unicode normalization, so this uses an Arrow UDF. ASCII rows bypass the UDF, and for the remaining
    rows only each batch's distinct non-ASCII words are normalized.
    """

    def strip_accents(texts: pa.Array) -> pa.Array:
        accents = re.compile("[\\u0300-\\u036f]")
        word_lists = pc.split_pattern(texts, " ")
        words = word_lists.flatten().dictionary_encode()
        non_ascii = pc.invert(pc.string_is_ascii(words.dictionary))
        stripped = (
            accents.sub("", unicodedata.normalize("NFD", w))
            for w in words.dictionary.filter(non_ascii).tolist()
        )
        normalized = pa.array(
            [unicodedata.normalize("NFC", w) for w in stripped], texts.type
        )
        vocabulary = pc.replace_with_mask(words.dictionary, non_ascii, normalized)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                word_lists.offsets, vocabulary.take(words.indices)
            ),
            " ",
        )

    is_ascii = F.octet_length(text).eqNullSafe(F.char_length(text))
    non_ascii_df = df.where(~is_ascii).withColumn(
        output_col, F.lower(F.arrow_udf(strip_accents, "string")(text))
    )
    return (
        df.where(is_ascii)
        .withColumn(output_col, F.lower(text))
        .unionByName(non_ascii_df)
    )


def remove_quotes(text: ColumnOrName) -> Column:
    """Remove ASCII quotes and apostrophes."""
    return F.regexp_replace(text, "['\"]", "")


def with_name_words(df: DataFrame, name: ColumnOrName) -> DataFrame:
    """Add a ``words`` column with the normalized tokens of a qualified name such as ``shop.order_items``."""
    normalized_df = with_normalized_text(
        df, "words", F.regexp_replace(name, NAME_DELIMITERS, " ")
    )
    return normalized_df.withColumn(
        "words", F.array_remove(F.split(remove_quotes("words"), " "), "")
    )


def shingles(words: ColumnOrName, size: int) -> Column:
    """Return every sequence of ``size`` consecutive words, joined by spaces."""
    start_words = F.slice(
        words, 1, F.greatest(F.array_size(words) - (size - 1), F.lit(0))
    )
    return F.transform(
        start_words, lambda _, index: F.array_join(F.slice(words, index + 1, size), " ")
    )
