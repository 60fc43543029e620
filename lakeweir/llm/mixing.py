"""Corpus sampling to meet target token shares by source, language and topic simultaneously.

Reweighting by one dimension changes the shares of the others. Iterative proportional fitting, or raking (Deming and
Stephan, 1940), rescales the **cells** (the observed value combinations) one **margin** at a time until all targets
are met. A cell's scaling factor, capped at 1, is the sampling probability of each of its documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import map_lookup, quoted
from lakeweir.llm.arrays import (
    combine_hashes,
    mix64,
    element_row_indices,
    slice_text_batches,
)
from lakeweir.llm.corpus import select_documents
from lakeweir.llm.words import split_words
from lakeweir.operators.joins import lookup_join
from lakeweir.sources.scratch import MaterializedResult, materialize, save

TOPIC_BITS = 3
# Tables with up to this many cells are fitted on the driver. Larger ones use Spark jobs with the same arithmetic.
MAX_LOCAL_CELLS = 200_000
MAX_SWEEPS = 200
TOLERANCE = 1e-6
# Cap scaling factors, which would otherwise diverge when a target is infeasible.
_MAX_FACTOR = 1e6


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of a column.

    ``shares`` sets fixed shares for specific values. The other values split the remainder in proportion to their token
    counts raised to ``exponent``: 1 preserves their ratios, 0 makes them equal. Shares are then normalized to sum to 1
    over the values that have tokens. Null is treated as a regular value.
    """

    column: str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if min(self.shares.values(), default=0) < 0:
            raise ValueError(f"The shares for {self.column} can't be negative")


BALANCED_MARGINS = (
    Margin("source", exponent=0.5),
    Margin("lang", exponent=0.7),
    Margin("topic", exponent=0.5),
)


def describe_documents(
    docs: DataFrame, columns: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Return ``doc_id``, the given columns, the word count as ``n_tokens``, and a ``topic``.

    Intended for corpora without topic labels: the topic is a short SimHash of a text's distinct words, so texts with
    similar vocabulary tend to share one. An empty text has topic 0. The corpus conventions in ``lakeweir.llm.corpus``
    apply.
    """
    texts = select_documents(docs, **{name: F.col(quoted(name)) for name in columns})
    return materialize(
        texts.mapInArrow(
            _describe_batches,
            f"{texts.drop('text').schema.toDDL()}, n_tokens long, topic long",
        )
    )


def sample_mixture(
    doc_metadata: DataFrame,
    margins: Sequence[Margin] = BALANCED_MARGINS,
    token_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a sampling ``probability`` and a ``sampled`` flag.

    The input needs ``doc_id``, ``n_tokens`` and the margin columns. In expectation, the sample contains ``token_share``
    of all tokens, distributed according to every margin. Sampling is without replacement, so a value with too few
    tokens for its share is included in full. The random draw depends only on ``doc_id`` and ``seed``. A null
    ``n_tokens`` is treated as 0, and a cell with no tokens has probability 0.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            "A mixture needs a margin, and a token share above 0 and at most 1"
        )
    columns = [quoted(margin.column) for margin in margins]
    docs = doc_metadata.select(
        "doc_id", *columns, F.zeroifnull("n_tokens").alias("n_tokens"), _cell(margins)
    )
    cell_totals = (
        docs.groupBy("_cell").agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
    )
    cells = save(cell_totals, cells=F.count("*"), tokens=F.zeroifnull(F.sum("tokens")))
    targets = _compute_targets(
        cells.rows, margins, token_share * cells.totals["tokens"]
    )
    rake = (
        _rake_in_memory
        if cells.totals["cells"] <= MAX_LOCAL_CELLS
        else _rake_on_cluster
    )
    fitted_cells = rake(
        cells.rows.withColumn("factor", F.lit(float(token_share))),
        targets,
        len(margins),
    )
    probabilities = fitted_cells.select(
        "_cell", F.round(F.least("factor", F.lit(1.0)), 9).alias("_probability")
    )
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2**53
    probability = F.coalesce("_probability", F.lit(0.0))
    return lookup_join(docs, probabilities, ["_cell"], "left").select(
        "doc_id",
        *columns,
        "n_tokens",
        probability.alias("probability"),
        (uniform_draw < probability).alias("sampled"),
    )


def report_margins(
    mixture: DataFrame,
    margins: Sequence[Margin] = BALANCED_MARGINS,
    token_share: float = 0.5,
) -> DataFrame:
    """Compare the output of ``sample_mixture`` with its targets. Pass the same settings used for sampling.

    Return one row per ``margin`` and ``value`` with nonzero ``tokens``, with the ``target`` token count, the count
    ``expected`` from the probabilities and the count actually ``sampled``. Target and expected counts differ when a
    value has too few tokens or margins conflict.
    """
    metrics = {
        "tokens": "n_tokens",
        "expected": "n_tokens * probability",
        "sampled": "IF(sampled, n_tokens, 0)",
    }
    cell_totals = mixture.groupBy(_cell(margins)).agg(
        *[F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items()]
    )
    cells = save(cell_totals.where("tokens > 0"), tokens=F.zeroifnull(F.sum("tokens")))
    margin_values = cells.rows.selectExpr(
        "posexplode(_cell) AS (margin, name)", *metrics
    )
    margin_totals = margin_values.groupBy("margin", F.array("name").alias("value")).agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    targets = _compute_targets(
        cells.rows, margins, token_share * cells.totals["tokens"]
    )
    margin_name = F.lit([margin.column for margin in margins])[F.col("margin")]
    return lookup_join(margin_totals, targets, ["margin", "value"]).select(
        margin_name.alias("margin"),
        F.col("value")[0].alias("value"),
        "tokens",
        "target",
        "expected",
        "sampled",
    )


def _cell(margins: Sequence[Margin]) -> Column:
    return F.array(
        *[F.col(quoted(margin.column)).cast("string") for margin in margins]
    ).alias("_cell")


def _compute_targets(
    cells: DataFrame, margins: Sequence[Margin], token_budget: float
) -> MaterializedResult:
    """Return token targets as ``(margin, value, target)``, with ``value`` wrapped in an array for null-safe joins."""
    margin_values = cells.selectExpr("posexplode(_cell) AS (margin, name)", "tokens")
    margin_totals = margin_values.groupBy("margin", "name").agg(
        F.sum("tokens").alias("tokens")
    )
    fixed_share = F.array(
        *[map_lookup(margin.shares, "name", "double") for margin in margins]
    )[F.col("margin")]
    exponent = F.array(*[F.lit(float(margin.exponent)) for margin in margins])[
        F.col("margin")
    ]
    free_weight = F.when(fixed_share.isNull(), F.pow("tokens", exponent))
    weights = materialize(
        margin_totals.select(
            "margin", "name", fixed_share.alias("fixed"), free_weight.alias("free")
        )
    )
    target = F.lit(0.0)
    for margin_index, fixed_total, free_total in (
        weights.groupBy("margin").sum("fixed", "free").fillna(0).collect()
    ):
        remaining_share = max(0.0, 1 - fixed_total) if free_total else 0.0
        share = F.coalesce(
            "fixed", F.col("free") * (remaining_share / (free_total or 1))
        ) / (fixed_total + remaining_share or 1)
        target = F.when(
            F.col("margin") == margin_index, share * token_budget
        ).otherwise(target)
    return save(
        weights.select("margin", F.array("name").alias("value"), target.alias("target"))
    )


def _rake_in_memory(
    cells: DataFrame, targets: MaterializedResult, margins: int
) -> DataFrame:
    table = cells.toArrow()
    target_by_key = {
        (margin_index, value[0]): target
        for margin_index, value, target in targets.rows.collect()
    }
    index_by_key = {key: index for index, key in enumerate(target_by_key)}
    indices_by_cell = [
        [index_by_key[key] for key in enumerate(cell)]
        for cell in table["_cell"].to_pylist()
    ]
    indices_by_margin = np.array(indices_by_cell, np.int64).reshape(-1, margins).T
    target_tokens = np.array([*target_by_key.values()])
    tokens = table["tokens"].to_numpy()
    factors = table["factor"].to_numpy()
    for _ in range(MAX_SWEEPS):
        previous_factors = factors
        for indices in indices_by_margin:
            expected_tokens = np.bincount(indices, tokens * np.minimum(factors, 1))[
                indices
            ]
            factors = np.minimum(
                factors
                * target_tokens[indices]
                / np.where(expected_tokens > 0, expected_tokens, 1),
                _MAX_FACTOR,
            )
        if np.all(
            np.abs(factors - previous_factors)
            <= TOLERANCE * np.maximum(previous_factors, TOLERANCE)
        ):
            break
    fitted_cells = pa.table({"_cell": table["_cell"], "factor": factors})
    return cells.sparkSession.createDataFrame(
        fitted_cells, "_cell array<string>, factor double"
    )


def _rake_on_cluster(
    cells: DataFrame, targets: MaterializedResult, margins: int
) -> DataFrame:
    state = save(cells)
    unconverged_count = F.expr(
        f"count_if(abs(factor - before) > {TOLERANCE} * greatest(before, {TOLERANCE}))"
    )
    for _ in range(MAX_SWEEPS):
        current_cells = state.rows.withColumn("before", F.col("factor"))
        for margin_index in range(margins):
            keyed_cells = current_cells.withColumn(
                "value", F.slice("_cell", margin_index + 1, 1)
            )
            expected_tokens = keyed_cells.groupBy("value").agg(
                F.expr("sum(tokens * least(factor, 1)) AS reached")
            )
            margin_targets = expected_tokens.join(
                targets.rows.where(f"margin = {margin_index}"), "value"
            )
            factor_expr = f"least(factor * target / IF(reached > 0, reached, 1), {_MAX_FACTOR}) AS factor"
            scaled_cells = lookup_join(
                keyed_cells, margin_targets, ["value"]
            ).selectExpr("_cell", "tokens", "before", factor_expr)
            previous_state = state
            state = save(scaled_cells, unsettled=unconverged_count)
            previous_state.discard()
            current_cells = state.rows
        if not state.totals["unsettled"]:
            break
    return state.rows


def _describe_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        doc_indices = element_row_indices(words.bounds)
        codes = pc.dictionary_encode(
            pa.array(combine_hashes(words.hashes, doc_indices))
        ).indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        hashes = mix64(words.hashes[is_first])
        topics = np.zeros(len(batch), np.int64)
        for bit in range(TOPIC_BITS):
            votes = np.bincount(
                doc_indices[is_first],
                (hashes >> np.uint64(bit) & np.uint64(1)) - 0.5,
                len(batch),
            )
            topics |= (votes > 0) << bit
        doc_metadata = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(np.diff(words.bounds))
        )
        yield doc_metadata.append_column("topic", pa.array(topics))
