"""Language model scoring with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of every order.
The weights depend on the token's **bucket**: the length of its longest context seen in training, and the bit length
of that context's count. They are learned by expectation-maximisation (EM) on leave-one-out counts: each training
document is subtracted from the counts and predicted from the remaining documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.arrays import (
    combine_hashes,
    count_occurrences,
    element_row_indices,
    row_sums,
)
from lakeweir.llm.corpus import select_documents, freeing_shuffles
from lakeweir.llm.ngram_counts import CountedBlock, NgramCounts, count_ngrams

MAX_ORDER = 4
MAX_ITERATIONS = 200
TOLERANCE = 1e-7

_COUNT_BITS = 64
# Held-out events are grouped by each estimate's ratio to the maximum, in half-bit steps. The last level represents 0.
_QUANTIZATION_LEVELS = 64


def score_texts(docs: DataFrame, in_training: Column, order: int = 3) -> DataFrame:
    """Train on the documents where ``in_training`` is true, then score all documents.

    Tokens are the ASCII-lowercased words plus an end marker, so an empty text has one token. The result contains
    ``held_out`` (true where the condition is false or null), ``n_tokens``, ``n_known`` (tokens seen in training), the
    corpus total ``train_tokens``, and two log10 probabilities of the text: ``base_score`` from unigrams with add-one
    smoothing, and the model's ``score``. All out-of-vocabulary words share one extra vocabulary entry, so both scores
    are 0 when there are no training documents. The corpus conventions in ``lakeweir.llm.corpus`` apply.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}")
    counts = count_ngrams(
        select_documents(docs, in_training=F.coalesce(in_training, F.lit(False))), order
    )
    with freeing_shuffles(docs.sparkSession):
        weights = learn_weights(counts)
    score_block = partial(
        _score_block,
        weights=weights,
        train_tokens=counts.train_tokens,
        outcomes=counts.vocabulary_size + 1,
    )
    return counts.map_blocks(
        score_block,
        """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double,
           score double""",
    )


def learn_weights(counts: NgramCounts) -> np.ndarray:
    """Return one row of mixture weights per bucket, with the uniform distribution's weight first.

    A bucket has at most ``_QUANTIZATION_LEVELS ** order`` event types per component, regardless of corpus size.
    """
    n_components = counts.order + 1

    def fit_bucket(events: pa.Table) -> pa.Table:
        bucket = events["bucket"][0].as_py()
        events = events.sort_by("kind")
        levels = np.array(
            np.unravel_index(
                events["kind"].to_numpy(), (_QUANTIZATION_LEVELS,) * n_components
            )
        )
        estimates = np.where(levels < _QUANTIZATION_LEVELS - 1, 2 ** (-levels / 2), 0)
        weights = maximize_likelihood(
            estimates, events["n"].to_numpy(), _uniform_weights(bucket, n_components)
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    count_events = partial(
        _count_held_out_events,
        train_tokens=counts.train_tokens,
        outcomes=counts.vocabulary_size + 1,
    )
    partial_counts = counts.map_blocks(count_events, "bucket long, kind long, n long")
    events = partial_counts.groupBy("bucket", "kind").agg(F.sum("n").alias("n"))
    bucket_weights = np.array(
        [
            _uniform_weights(bucket, n_components)
            for bucket in range(n_components * _COUNT_BITS)
        ]
    )
    for bucket, weights in (
        events.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
        .collect()
    ):
        bucket_weights[bucket] = weights
    return bucket_weights


def maximize_likelihood(
    estimates: np.ndarray, frequencies: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit mixture weights with EM. ``estimates`` has one row per component and one column per event type.

    ``initial_weights`` also acts as a prior worth one event, so no usable component ends up with a weight of 0.
    """
    weights = initial_weights
    for _ in range(MAX_ITERATIONS):
        expected_counts = (
            weights * (estimates @ (frequencies / (weights @ estimates)))
            + initial_weights
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < TOLERANCE:
            break
    return weights


def _uniform_weights(bucket: int, n_components: int) -> np.ndarray:
    is_usable = np.arange(n_components) <= bucket // _COUNT_BITS
    return is_usable / is_usable.sum()


def _compute_estimates(
    counts: Sequence[np.ndarray],
    total_tokens: np.ndarray | int,
    bounds: np.ndarray,
    outcomes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and one row of estimates per component, excluding start markers."""
    token_indices = np.delete(np.arange(bounds[-1]), bounds[:-1])
    estimates = np.full((len(counts) + 1, len(token_indices)), 1 / outcomes)
    buckets = np.zeros(len(token_indices), np.int64)
    lower_order_counts = np.broadcast_to(total_tokens, bounds[-1])
    for n, ngram_counts in enumerate(counts, 1):
        context_counts = lower_order_counts[token_indices - 1]
        estimates[n] = ngram_counts[token_indices] / np.maximum(context_counts, 1)
        buckets = np.where(
            context_counts > 0,
            n * _COUNT_BITS + (n > 1) * np.frexp(context_counts)[1],
            buckets,
        )
        lower_order_counts = ngram_counts
    return buckets, estimates


def _count_held_out_events(
    block: CountedBlock, train_tokens: int, outcomes: int
) -> pa.Table:
    doc_indices = element_row_indices(block.bounds)
    lengths = np.diff(block.bounds)
    train_mask = block.in_training[doc_indices]
    for keys, counts in zip(block.keys, block.counts):
        counts[train_mask] -= count_occurrences(
            combine_hashes(keys[train_mask], doc_indices[train_mask])
        )
    buckets, estimates = _compute_estimates(
        block.counts, train_tokens - (lengths - 1)[doc_indices], block.bounds, outcomes
    )
    max_estimates = estimates.max(axis=0)
    event_keys = buckets
    for estimate in estimates:
        level = np.rint(
            -2
            * np.log2(
                np.maximum(
                    estimate / max_estimates, 2 ** (-(_QUANTIZATION_LEVELS - 1) / 2)
                )
            )
        )
        event_keys = event_keys * _QUANTIZATION_LEVELS + level.astype(np.int64)
    event_keys, frequencies = np.unique(
        event_keys[np.repeat(block.in_training, lengths - 1)], return_counts=True
    )
    buckets, event_types = np.divmod(event_keys, _QUANTIZATION_LEVELS ** len(estimates))
    return pa.table({"bucket": buckets, "kind": event_types, "n": frequencies})


def _score_block(
    block: CountedBlock, weights: np.ndarray, train_tokens: int, outcomes: int
) -> pa.Table:
    buckets, estimates = _compute_estimates(
        block.counts, train_tokens, block.bounds, outcomes
    )
    probabilities = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    unigram_counts = np.delete(block.counts[0], block.bounds[:-1])
    bounds = block.bounds - np.arange(len(block.bounds))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.in_training,
            "n_tokens": np.diff(bounds),
            "n_known": row_sums(unigram_counts > 0, bounds),
            "train_tokens": np.full(len(block.doc_ids), train_tokens),
            "base_score": row_sums(
                np.log10((unigram_counts + 1) / (train_tokens + outcomes)),
                bounds,
                np.float64,
            ),
            "score": row_sums(np.log10(probabilities), bounds, np.float64),
        }
    )
