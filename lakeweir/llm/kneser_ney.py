"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998), trained and applied by joins on n-gram keys.

The model representation needs no positional lookups. The probability of an unseen n-gram is that of its suffix times
its context's backoff weight, so a text's log probability is a sum with one **weight** per occurrence of a known
n-gram: its log gain over the backoff probability, plus its log backoff weight as the next token's context.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.arrays import element_row_indices, row_sums, slice_text_batches
from lakeweir.llm.corpus import freeing_shuffles, broadcast_value
from lakeweir.llm.words import tokenize_for_lm, ngram_keys
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.projection import union_all
from lakeweir.sources.scratch import MaterializedResult, save

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
MAX_SLOTS = 1 << 20
# Weights are integer multiples of this unit, so their sums don't depend on summation order.
_FIXED_POINT_UNIT = 1e-9
# Offsets of the 6-bit fields in a key that select its bits in a slot's Bloom filter.
_BIT_FIELDS = (40, 46, 52)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained Kneser-Ney model.

    ``weights`` holds ``(key, weight, frequency)`` for ``size`` n-grams. ``floor`` is the log10 probability of an
    out-of-vocabulary word.
    """

    order: int
    weights: DataFrame
    size: int
    floor: float


class _SlotTable(NamedTuple):
    """A bounded hash table. Each slot holds its most frequent key, that key's weight and a Bloom filter of its keys."""

    keys: np.ndarray
    weights: np.ndarray
    filters: np.ndarray


def train(texts: DataFrame, order: int = 3) -> KneserNeyModel:
    """Fit a model to the non-null ``text`` of every row. Tokens are the ASCII-lowercased words plus an end marker.

    All out-of-vocabulary words share one extra vocabulary entry, which has probability 1 if there is no training text.
    """
    if order < 1:
        raise ValueError("The order must be positive")
    with freeing_shuffles(texts.sparkSession):
        levels = _compute_adjusted_counts(texts, order)
        unigram_stats = levels[0].totals
        discounts = _estimate_level_discounts(levels[0])
        total = max(unigram_stats["total"], 1)
        counts_of_counts = (
            unigram_stats["n1"],
            unigram_stats["n2"],
            unigram_stats["size"] - unigram_stats["n1"] - unigram_stats["n2"],
        )
        oov_probability = (
            float(np.dot(discounts, counts_of_counts) or 1)
            / total
            / (unigram_stats["size"] + 1)
        )
        estimates_by_order = [
            save(
                levels[0].rows.select(
                    F.col("gram1").alias("key"),
                    (
                        (F.col("count") - _discount_for_count(discounts)) / total
                        + oov_probability
                    ).alias("probability"),
                    F.lit(oov_probability).alias("fallback"),
                    "frequency",
                )
            )
        ]
        backoffs_by_order = []
        for n, level in enumerate(levels[1:], 2):
            backoffs, estimates = _interpolate(level, estimates_by_order[-1], n)
            backoffs_by_order.append(backoffs)
            estimates_by_order.append(estimates)
        factors = union_all(
            [
                result.rows.selectExpr(
                    "key", "probability / fallback AS factor", "frequency"
                )
                for result in estimates_by_order
            ]
            + [
                result.rows.selectExpr(
                    "context AS key", "reserve AS factor", "uses AS frequency"
                )
                for result in backoffs_by_order
            ]
        )
        weight = F.sum(
            F.round(F.log10("factor") / _FIXED_POINT_UNIT).cast("long")
        ).alias("weight")
        weights = save(
            factors.groupBy("key").agg(weight, F.max("frequency").alias("frequency")),
            size=F.count("*"),
        )
    for intermediate in (*levels, *estimates_by_order, *backoffs_by_order):
        intermediate.discard()
    return KneserNeyModel(
        order, weights.rows, weights.totals["size"], math.log10(oov_probability)
    )


def compute_log_probabilities(texts: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``n_tokens`` and ``log10_probability`` for each ``(doc_id, text)`` row. ``doc_id`` must be unique.

    N-grams are shuffle-joined to the model by key. A broadcast table of at most ``MAX_SLOTS`` entries is checked
    first: it resolves hot keys map-side to avoid partition skew, and filters out most unknown keys before the shuffle.
    """
    slots = broadcast_value(texts.sparkSession, _build_slot_table(model))
    lookup_ngrams = partial(_lookup_ngrams, order=model.order, slots=slots)
    lookups = texts.select("doc_id", "text").mapInArrow(
        lookup_ngrams, "doc_id long, key long, local array<long>"
    )
    joined = lookups.join(model.weights.hint("merge"), "key", "left")
    doc_totals = joined.groupBy("doc_id").agg(
        F.expr("sum(local[0]) AS n_tokens"),
        F.expr("sum(coalesce(local[1], weight)) AS weight"),
    )
    log_probability = (
        F.col("n_tokens") * model.floor + F.col("weight") * _FIXED_POINT_UNIT
    )
    return doc_totals.select(
        "doc_id", "n_tokens", log_probability.alias("log10_probability")
    )


def estimate_modified_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1 to 4.

    Return ``FALLBACK_DISCOUNTS`` if sparse data makes any estimate undefined or non-positive.
    """
    n = dict(enumerate(counts_of_counts, 1))
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    discounts = tuple(
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _estimate_level_discounts(level: MaterializedResult) -> tuple[float, ...]:
    return estimate_modified_discounts([level.totals[f"n{k}"] for k in (1, 2, 3, 4)])


def _discount_for_count(discounts: Sequence[float]) -> Column:
    return F.element_at(
        F.array(*map(F.lit, discounts)), F.least("count", F.lit(3)).cast("int")
    )


def _key_columns(n: int) -> list[str]:
    """Return the key column names for an n-gram, its suffixes and their contexts."""
    return [
        *[f"gram{k}" for k in range(1, n + 1)],
        *[f"context{k}" for k in range(2, n + 1)],
    ]


def _compute_adjusted_counts(texts: DataFrame, order: int) -> list[MaterializedResult]:
    """Return counts per order, lowest first: raw counts for the highest order, continuation counts for the others."""

    def extract_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens = tokenize_for_lm(batch["text"])
            keys = [ngrams.view(np.int64) for ngrams in ngram_keys(tokens, order)]
            end_indices = np.delete(np.arange(len(tokens.hashes)), tokens.bounds[:-1])
            columns = [ngrams[end_indices] for ngrams in keys] + [
                ngrams[end_indices - 1] for ngrams in keys[:-1]
            ]
            yield pa.record_batch(columns, names=_key_columns(order))

    schema = ", ".join(f"{name} long" for name in _key_columns(order))
    ngrams_df = (
        texts.select("text")
        .mapInArrow(extract_ngrams, schema)
        .withColumn("frequency", F.lit(1))
    )
    counts_of_counts = {f"n{k}": F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    levels: list[MaterializedResult] = []
    for n in range(order, 0, -1):
        counts = ngrams_df.groupBy(*_key_columns(n)).agg(
            F.expr("count(*) AS count"), F.expr("sum(frequency) AS frequency")
        )
        levels.insert(
            0,
            save(
                counts,
                size=F.count("*"),
                total=F.zeroifnull(F.sum("count")),
                **counts_of_counts,
            ),
        )
        ngrams_df = levels[0].rows
    return levels


def _interpolate(
    level: MaterializedResult, lower_order: MaterializedResult, n: int
) -> tuple[MaterializedResult, MaterializedResult]:
    """Return the context backoff weights and the interpolated n-gram probabilities for order ``n``."""
    ngrams = level.rows.selectExpr(
        f"gram{n} AS key",
        f"context{n} AS context",
        f"gram{n - 1} AS suffix",
        "count",
        "frequency",
    ).withColumn("discount", _discount_for_count(_estimate_level_discounts(level)))
    agg_exprs = (
        "sum(count) AS total",
        "sum(discount) / sum(count) AS reserve",
        "sum(frequency) AS uses",
    )
    backoffs = save(ngrams.groupBy("context").agg(*map(F.expr, agg_exprs)))
    with_backoff = save(
        lookup_join(ngrams, backoffs, ["context"]).selectExpr(
            "key", "suffix", "(count - discount) / total AS own", "reserve", "frequency"
        )
    )
    suffixes = lower_order.select(
        F.col("key").alias("suffix"), F.col("probability").alias("lower")
    )
    estimates = save(
        lookup_join(with_backoff.rows, suffixes, ["suffix"]).selectExpr(
            "key",
            "own + reserve * lower AS probability",
            "reserve * lower AS fallback",
            "frequency",
        )
    )
    with_backoff.discard()
    return backoffs, estimates


def _build_slot_table(model: KneserNeyModel) -> _SlotTable:
    n_slots = min(MAX_SLOTS, 1 << (model.size // 4).bit_length())
    bloom_mask = " | ".join(
        f"shiftleft(1L, CAST(shiftright(key, {offset}) & 63 AS INT))"
        for offset in _BIT_FIELDS
    )
    agg_exprs = (
        "max_by(key, frequency) AS key",
        "max_by(weight, frequency) AS weight",
        f"bit_or({bloom_mask}) AS filter",
    )
    with freeing_shuffles(model.weights.sparkSession):
        occupied_slots = (
            model.weights.groupBy(F.expr(f"key & {n_slots - 1} AS slot"))
            .agg(*map(F.expr, agg_exprs))
            .toArrow()
        )
    table = np.zeros((3, n_slots), np.int64)
    table[:, occupied_slots["slot"].to_numpy()] = [
        occupied_slots[name].to_numpy() for name in ("key", "weight", "filter")
    ]
    return _SlotTable(*table)


def _lookup_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, slots: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield one row per n-gram that still needs the shuffle join, plus one summary row per document.

    The summary row's ``local`` column holds the token count and the sum of the weights resolved map-side.
    """
    table: _SlotTable = slots.value
    for batch in slice_text_batches(batches):
        tokens = tokenize_for_lm(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        token_doc_ids = doc_ids[element_row_indices(tokens.bounds)]
        local_weights = np.zeros(len(doc_ids), np.int64)
        for ngrams in ngram_keys(tokens, order):
            keys = ngrams.view(np.int64)
            slot_indices = keys & (len(table.keys) - 1)
            is_hot = table.keys[slot_indices] == keys
            local_weights += row_sums(
                table.weights[slot_indices] * is_hot, tokens.bounds
            )
            bloom_filters = table.filters[slot_indices]
            needs_join = ~is_hot
            for offset in _BIT_FIELDS:
                needs_join &= (bloom_filters >> (keys >> offset & 63) & 1).astype(bool)
            null_totals = pa.nulls(np.count_nonzero(needs_join), pa.list_(pa.int64()))
            yield pa.record_batch(
                {
                    "doc_id": token_doc_ids[needs_join],
                    "key": keys[needs_join],
                    "local": null_totals,
                }
            )
        local_totals = np.column_stack([np.diff(tokens.bounds) - 1, local_weights])
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "key": doc_ids,
                "local": pa.array(local_totals.tolist(), pa.list_(pa.int64())),
            }
        )
