"""Document quality rules, and host-level filtering based on how often a host's documents fail them.

A host's raw failure rate is noisy when it has few documents. Rates are therefore smoothed towards a beta prior
fitted to all hosts (empirical Bayes), so a small host is rejected for repeated failures but not for one bad page.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import ColumnOrName, as_column
from lakeweir.llm.arrays import (
    combine_hashes,
    from_binary,
    count_occurrences,
    element_row_indices,
    row_sums,
    slice_text_batches,
)
from lakeweir.llm.corpus import select_documents
from lakeweir.llm.words import (
    WHITE_SPACE,
    Words,
    byte_mask,
    split_words,
    window_hashes,
    count_remaining_words,
)
from lakeweir.operators.joins import lookup_join
from lakeweir.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Each rule is a SQL predicate on the metric columns; a document fails the rule when it is true.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
EXTRA_RULES = {
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Minimum and maximum effective sample size of the prior, in documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


class BetaPrior(NamedTuple):
    """A beta prior on a host's failure rate, as pseudo-counts of ``alpha`` failures and ``beta`` passes."""

    alpha: float
    beta: float


def extract_url_host(url: ColumnOrName) -> Column:
    """Return the lower-case host of a URL without a leading ``www.``, or null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def judge_documents(
    docs: DataFrame,
    host: ColumnOrName = "source",
    extra_rules: Mapping[str, str] = EXTRA_RULES,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return each document's ``METRIC_COLUMNS``, failed rules, host rejection status, and whether it is ``kept``.

    A document is kept unless it fails a rule or its host's smoothed failure rate exceeds ``max_host_rate``; a value
    exactly at a threshold passes. ``base_failed`` covers ``BASE_RULES``, which always apply, so empty texts fail.
    Documents with a null host skip the host check. The corpus rules of ``lakeweir.llm.corpus`` apply.
    """
    rules = {**extra_rules, **BASE_RULES}
    failed_rules = F.array_compact(
        F.array(*[F.when(F.expr(rules[name]), name) for name in sorted(rules)])
    )
    metrics = compute_text_metrics(
        select_documents(docs, host=as_column(host).cast("string"))
    )
    rule_results = materialize(metrics.withColumn("failed_rules", failed_rules))
    host_quality = evaluate_host_quality(rule_results, max_host_rate).select(
        "host", "host_rate", "host_rejected"
    )
    return lookup_join(rule_results, host_quality, ["host"], "left").selectExpr(
        "doc_id",
        *METRIC_COLUMNS[:-1],
        f"{' OR '.join(BASE_RULES.values())} AS base_failed",
        "size(failed_rules) = 0 AND host_rejected IS NOT TRUE AS kept",
        "n_lines",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_rate",
        "host_rejected IS TRUE AS host_rejected",
    )


def evaluate_host_quality(rule_results: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Aggregate ``(host, failed_rules)`` rows by host, with the posterior mean ``host_rate`` and ``host_rejected``."""
    by_host = rule_results.where("host IS NOT NULL").groupBy("host")
    host_counts = materialize(
        by_host.agg(
            F.expr("count(*) AS n_docs"),
            F.expr("count_if(size(failed_rules) > 0) AS n_failed"),
        )
    )
    prior = fit_beta_prior(host_counts)
    posterior_mean = (F.col("n_failed") + prior.alpha) / (
        F.col("n_docs") + prior.alpha + prior.beta
    )
    return host_counts.withColumn("host_rate", F.round(posterior_mean, 9)).withColumn(
        "host_rejected", F.col("host_rate") > max_rate
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to rows of ``(n_docs, n_failed)`` by the method of moments.

    The overdispersion of the hosts' failure rates gives the within-host correlation, which determines the prior's
    strength. Hosts are weighted equally, so one with a third of the corpus doesn't dominate the prior.
    """
    moments = (
        "avg(n_failed / n_docs)",
        "var_samp(n_failed / n_docs)",
        "avg(1D / n_docs)",
    )
    mean, variance, mean_inverse_size = host_counts.selectExpr(*moments).first()
    mean = 0.5 if mean is None else mean
    min_strength, strength = _PRIOR_STRENGTH_BOUNDS
    if variance and mean_inverse_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` of each row with its ``METRIC_COLUMNS``.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts the
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts the words
    covered by 5-grams that occur more than once in the text.
    """
    schema = ", ".join(
        [docs.drop("text").schema.toDDL(), *[f"{name} long" for name in METRIC_COLUMNS]]
    )
    return docs.mapInArrow(_compute_batch_metrics, schema)


def _compute_batch_metrics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        text_bytes, bounds = from_binary(batch["text"])
        words = split_words(batch["text"])
        n_lines, n_distinct_lines = _count_lines(batch["text"])
        metrics = {
            "n_words": np.diff(words.bounds),
            "word_chars": row_sums(
                ~byte_mask(text_bytes, WHITE_SPACE + _CONTINUATION_BYTES), bounds
            ),
            "n_symbols": row_sums(byte_mask(text_bytes, SYMBOLS), bounds),
            "n_dup_lines": n_lines - n_distinct_lines,
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": n_lines,
        }
        yield pa.record_batch(
            {name: batch[name] for name in batch.schema.names if name != "text"}
            | metrics
        )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    row_indices = pc.list_parent_indices(line_lists).to_numpy()
    is_non_blank = (
        pc.binary_length(pc.ascii_trim(lines, WHITE_SPACE.decode())).to_numpy() > 0
    )
    line_codes = pc.dictionary_encode(lines).indices.to_numpy()
    distinct_keys = np.unique((row_indices << 32 | line_codes)[is_non_blank])
    return np.bincount(row_indices[is_non_blank], minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    window_starts = np.flatnonzero(count_remaining_words(words.bounds) >= REPEAT_WINDOW)
    keys = combine_hashes(
        window_hashes(words.hashes, REPEAT_WINDOW), element_row_indices(words.bounds)
    )
    repeated_starts = window_starts[count_occurrences(keys[window_starts]) > 1]
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return row_sums(is_covered, words.bounds)
