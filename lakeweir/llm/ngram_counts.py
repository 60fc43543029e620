"""Corpus-wide n-gram counts, joined back to the documents that contain each n-gram.

A row per token and order would be many times the size of the corpus, so the data is shuffled in packed form. Documents
are tokenized once into **blocks** of a few megabytes. Each block sends its distinct n-grams, with their counts, to
**shards** partitioned by hash range; a shard sums the counts and responds in request order. This pre-aggregation
limits skew: however frequent an n-gram is, its shard gets one entry for it per block. Blocks and responses are bucketed
identically, so the responses are shuffled once and the blocks never, however many passes read them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    row_sums,
    mark_run_starts,
    slice_text_batches,
    to_binary,
)
from lakeweir.llm.corpus import freeing_shuffles
from lakeweir.llm.words import Words, tokenize_for_lm, ngram_keys
from lakeweir.operators.projection import union_all
from lakeweir.sources.scratch import materialize_bucketed, save

BLOCK_BYTES = 3 << 20
TOKENS_PER_SHARD = 1_500_000

_BLOCK_SCHEMA = """block long, doc_ids array<long>, in_training array<boolean>, lengths array<long>, vocabulary binary,
             codes binary, n_tokens long, train_tokens long"""
_COUNT_OVERFLOW_MARKER = 255
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


class CountedBlock(NamedTuple):
    """A block of documents with, for each order, the key and training count of the n-gram ending at each token."""

    doc_ids: np.ndarray
    in_training: np.ndarray
    bounds: np.ndarray
    keys: list[np.ndarray]
    counts: list[np.ndarray]


@dataclass(frozen=True)
class NgramCounts:
    """A tokenized corpus with its n-gram counts. The totals include EOS tokens but not BOS tokens."""

    order: int
    train_tokens: int
    vocabulary_size: int
    _blocks: DataFrame
    _answers: DataFrame

    def map_blocks(
        self, function: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``function`` to every block of the corpus."""
        order = self.order

        def apply_to_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            [(tokens, doc_ids, in_training)] = _unpack_blocks(blocks)
            keys, counts = ngram_keys(tokens, order), []
            for n, ngrams in enumerate(keys, 1):
                totals = _unpack_counts(
                    responses.filter(pc.field("n") == n).sort_by("shard")
                )
                counts.append(totals[np.unique(ngrams, return_inverse=True)[1]])
            return function(
                CountedBlock(doc_ids, in_training, tokens.bounds, keys, counts)
            )

        return (
            self._blocks.groupBy("block")
            .cogroup(self._answers.groupBy("block"))
            .applyInArrow(apply_to_block, schema)
        )


def count_ngrams(docs: DataFrame, order: int) -> NgramCounts:
    """Count the n-grams up to ``order`` in the ``in_training`` rows of unique ``(doc_id, text, in_training)``."""
    blocks = save(
        docs.mapInArrow(_pack_blocks, _BLOCK_SCHEMA),
        tokens=F.expr("coalesce(sum(n_tokens), 0)"),
        train_tokens=F.expr("coalesce(sum(train_tokens), 0)"),
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, math.ceil(blocks.totals["tokens"] / TOKENS_PER_SHARD))
    responses = []
    # Process one order at a time, so that only one order's keys are on disk at once.
    with freeing_shuffles(docs.sparkSession):
        for n in range(1, order + 1):
            build_requests = partial(_build_count_requests, n=n, shards=num_shards)
            requests = blocks.rows.mapInArrow(
                build_requests,
                "block long, shard long, keys binary, small binary, large binary",
            )
            global_counts = requests.groupBy("shard").applyInArrow(
                _resolve_count_requests,
                "block long, shard long, small binary, large binary, n_seen long",
            )
            responses.append(
                save(
                    global_counts.withColumn("n", F.lit(n)),
                    seen=F.expr("coalesce(sum(n_seen), 0)"),
                )
            )
        num_buckets = min(
            num_shards, int(docs.sparkSession.conf.get(_MAX_BUCKETS_SETTING))
        )
        all_responses = union_all([saved.rows for saved in responses])
        bucketed_responses = materialize_bucketed(
            all_responses.repartition(num_buckets, "block"), "block", num_buckets
        )
    bucketed_blocks = materialize_bucketed(blocks.rows, "block", num_buckets)
    for intermediate in (blocks, *responses):
        intermediate.discard()
    vocabulary_size = max(0, responses[0].totals["seen"] - 1)
    return NgramCounts(
        order,
        blocks.totals["train_tokens"],
        vocabulary_size,
        bucketed_blocks,
        bucketed_responses,
    )


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, BLOCK_BYTES):
        tokens = tokenize_for_lm(batch["text"])
        encoded = pc.dictionary_encode(pa.array(tokens.hashes))
        lengths = np.diff(tokens.bounds)
        in_training = batch["in_training"].to_numpy(zero_copy_only=False)
        # Group the bytes by significance (byte stream split), so the high-order bytes compress to almost nothing.
        byte_planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
        block = {
            "block": batch["doc_id"][0].as_py(),
            "doc_ids": batch["doc_id"].to_numpy(),
            "in_training": in_training,
            "lengths": lengths,
            "vocabulary": encoded.dictionary.to_numpy().tobytes(),
            "codes": zstandard.compress(byte_planes.tobytes(), 1),
            "n_tokens": int((lengths - 1).sum()),
            "train_tokens": int((lengths - 1)[in_training].sum()),
        }
        yield pa.RecordBatch.from_pylist([block])


def _unpack_blocks(
    blocks: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    for row_index in range(len(blocks)):
        [block] = blocks.slice(row_index, 1).to_pylist()
        byte_planes = np.frombuffer(
            zstandard.decompress(block["codes"]), np.uint8
        ).reshape(4, -1)
        hashes = np.frombuffer(block["vocabulary"], np.uint64)[
            byte_planes.T.ravel().view(np.int32)
        ]
        yield Words(hashes, lengths_to_bounds(block["lengths"])), np.array(
            block["doc_ids"]
        ), np.array(block["in_training"])


def _build_count_requests(
    batches: Iterable[pa.RecordBatch], n: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens, doc_ids, in_training in _unpack_blocks(batch):
            ngrams = ngram_keys(tokens, n)[-1]
            keys, counts = np.unique(ngrams, return_counts=True)
            held_out_keys, held_out_counts = np.unique(
                ngrams[np.repeat(~in_training, np.diff(tokens.bounds))],
                return_counts=True,
            )
            counts[np.searchsorted(keys, held_out_keys)] -= held_out_counts
            shard_ids = (
                (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            ).view(np.int64)
            bounds = np.flatnonzero(np.append(mark_run_starts(shard_ids), True))
            routing_columns = {
                "block": np.full(len(bounds) - 1, doc_ids[0]),
                "shard": shard_ids[bounds[:-1]],
            }
            yield pa.record_batch(
                routing_columns
                | {"keys": to_binary(keys, bounds)}
                | _pack_counts(counts, bounds)
            )


def _resolve_count_requests(requests: pa.Table) -> pa.Table:
    keys, bounds = from_binary(requests["keys"], np.uint64)
    sort_indices = np.argsort(keys)
    group_bounds = np.flatnonzero(np.append(mark_run_starts(keys[sort_indices]), True))
    counts = _unpack_counts(requests)
    totals = row_sums(counts[sort_indices], group_bounds)
    counts[sort_indices] = np.repeat(totals, np.diff(group_bounds))
    n_seen = np.zeros(len(requests), np.int64)
    n_seen[0] = np.count_nonzero(totals)
    routing_columns = {"block": requests["block"], "shard": requests["shard"]}
    return pa.table(routing_columns | _pack_counts(counts, bounds) | {"n_seen": n_seen})


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Encode each count in one byte, with eight extra bytes for the few that overflow."""
    overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW_MARKER)
    return {
        "small": to_binary(
            np.minimum(counts, _COUNT_OVERFLOW_MARKER).astype(np.uint8), bounds
        ),
        "large": to_binary(
            counts[overflow_indices], np.searchsorted(overflow_indices, bounds)
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = from_binary(rows["small"])[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_MARKER] = from_binary(rows["large"], np.int64)[0]
    return counts
