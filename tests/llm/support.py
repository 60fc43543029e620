"""Synthetic corpora and helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakeweir.sources.scratch import create_literal_df
from tests.support.frames import collect_as_dicts, load

# Synthetic edge cases: null, empty, whitespace-only, unusual whitespace, multibyte characters and a very long word.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "a\u00a0b\u2003c \x1c \x00 \x00\x00",
    "ÉCOLE École 주문 😀",
    "x" * 70,
    "\n\n",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate random text with a Zipf-like word frequency distribution, as in natural language."""
    rng = random.Random(seed)
    return " ".join(
        _make_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word insertions, deletions or replacements."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        position = rng.randrange(len(words))
        edit_type = rng.choice(["insert", "delete", "replace"])
        words[position : position + (edit_type != "insert")] = (
            [] if edit_type == "delete" else [f"new{seed}x{i}"]
        )
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split on ASCII whitespace, optionally lowercasing A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def create_corpus_df(
    spark: SparkSession,
    texts: Sequence[str | None] | Mapping[int, str | None],
    parts: int = 3,
) -> DataFrame:
    """Create a corpus DataFrame with shuffled rows in ``parts`` partitions. Texts without IDs are numbered from 0."""
    rows = [
        (doc_id, text, "en", "web") for doc_id, text in index_texts_by_id(texts).items()
    ]
    random.Random(0).shuffle(rows)
    docs = create_literal_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    return docs.repartition(parts, "doc_id")


def index_texts_by_id(
    texts: Sequence[str | None] | Mapping[int, str | None],
) -> dict[int, str | None]:
    """Return the texts keyed by document ID."""
    return dict(texts) if isinstance(texts, Mapping) else dict(enumerate(texts))


def load_sample_texts(data_dir: str) -> dict[int, str | None]:
    """Load the sample document texts, keyed by document ID."""
    return {row["doc_id"]: row["text"] for row in load(data_dir, "documents")}


def collect_by_doc_id(df: DataFrame) -> dict[int, dict[str, Any]]:
    """Collect rows into a dict keyed by ``doc_id``, asserting one row per document."""
    rows = collect_as_dicts(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def _make_word(word_id: int) -> str:
    syllables = ("ta", "ri", "mon", "el", "sku", "po", "an", "vi", "ust", "ge")
    return "".join(syllables[int(digit)] for digit in str(word_id))
