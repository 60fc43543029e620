"""Exact substring deduplication: remove every byte of a long string that has occurred earlier in the corpus.

A **window** is the ``min_bytes`` bytes starting at a given position. A suffix array sorted to that depth identifies
equal windows. Spark builds its ranks by prefix doubling with discarding: it sorts positions by a short seed, then
by pairs of ranks at growing offsets, and drops a position as soon as its rank is unique.

One row per corpus byte at every step would be hundreds of times the input size, so the windows are first bucketed
and pre-aggregated, without missing any duplicates:

- A window's **anchor** (minimizer) is the minimum hash of its half-length substrings. Equal windows have equal
  anchors, so each anchor's windows can be ranked independently, with no shuffle between steps.
- Consecutive windows with the same anchor form a **segment**. Among segments with equal fingerprints, only the
  first is ranked, as the rest are exact duplicates. A segment with a unique anchor needs no ranking.
- A hot anchor, such as one at the edge of a passage shared by many different texts, is split to avoid skew: each
  of its windows uses the hash of the full window as its anchor.
- The remaining candidates are bucketed again, by longer substrings, into shorter segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeweir.llm.arrays import (
    GOLDEN_RATIO_64,
    MAX_SLICE_BYTES,
    lengths_to_bounds,
    combine_hashes,
    isin_sorted,
    from_binary,
    mix64,
    ranges,
    element_row_indices,
    row_sums,
    mark_run_starts,
    slice_text_batches,
    to_binary,
)
from lakeweir.llm.corpus import select_documents, freeing_shuffles
from lakeweir.operators.projection import union_all
from lakeweir.sources.scratch import save

MAX_SEED_BYTES = 32
# Anchor substring length for each bucketing pass, as a fraction of the window length.
ANCHOR_LENGTH_RATIOS = (0.5, 0.9)
WINDOWS_PER_TASK = 100_000
# Sample one in this many documents to detect hot anchors. They only affect partitioning, never the result.
CROWD_SAMPLING = 64
MIN_HOT_ANCHOR_SAMPLES = 8
MAX_HOT_ANCHORS = 100_000

_SEGMENT_SCHEMA = "anchor long, content long, doc_id long, start int, length int"


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one; occurrences may overlap.
    Texts are compared as UTF-8 bytes and matches never cross documents. Returns one row per document with
    ``n_bytes``, the maximal removed ``spans`` as zero-based ``(start, end)`` byte offsets, and the remaining bytes in
    ``kept``. A span may split a multi-byte character. Texts shorter than ``min_bytes`` are unchanged even if they are
    duplicates. The corpus rules of ``lakeweir.llm.corpus`` apply.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_documents(docs).withColumn("text", F.col("text").cast("binary"))
    candidates = texts.selectExpr("0L AS anchor", "doc_id", "0 AS start", "text")
    spans = []
    with freeing_shuffles(docs.sparkSession):
        hot_anchors = _find_hot_anchors(candidates, min_bytes)
        for ratio in ANCHOR_LENGTH_RATIOS:
            segments = _filter_candidate_segments(
                _split_into_segments(candidates, min_bytes, ratio, hot_anchors)
            )
            saved = save(
                segments,
                windows=F.expr(
                    f"coalesce(sum(IF(is_copy, 0, length - {min_bytes - 1})), 0)"
                ),
            )
            spans.append(
                saved.rows.where("is_copy").selectExpr(
                    "doc_id", "start", "start + length AS end"
                )
            )
            candidates = _with_text(saved.rows.where("NOT is_copy"), texts)
    num_tasks = math.ceil(saved.totals["windows"] / WINDOWS_PER_TASK)
    by_anchor = candidates.repartition(
        max(num_tasks, docs.sparkSession.sparkContext.defaultParallelism), "anchor"
    )

    # All windows in a segment overlap, so its duplicate windows form a single span.
    duplicates = (
        rank_windows(by_anchor, min_bytes)
        .where("rank < position")
        .groupBy("anchor", "doc_id", "stretch")
    )
    duplicate_spans = duplicates.agg(
        F.min("start").alias("start"), (F.max("start") + min_bytes).alias("end")
    )
    all_spans = union_all([*spans, duplicate_spans.select("doc_id", "start", "end")])
    spans_by_doc = all_spans.groupBy("doc_id").agg(
        F.expr("collect_list(struct(start, end)) AS spans")
    )
    return texts.join(spans_by_doc.hint("merge"), "doc_id", "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def rank_windows(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Rank the windows of ``(anchor, doc_id, start, text)`` rows, partitioned by anchor, using prefix doubling.

    Positions are numbered in corpus order, and a ``rank`` is the first ``position`` with the same bytes and the
    same anchor. Windows with a unique rank are dropped.
    """
    prefix_lengths = [min_bytes]
    while prefix_lengths[0] > MAX_SEED_BYTES:
        prefix_lengths.insert(0, (prefix_lengths[0] + 1) // 2)
    # Rank only the positions needed to build a full window.
    shifts = {0}
    for current_length, next_length in pairwise(prefix_lengths):
        shifts |= {shift + next_length - current_length for shift in shifts}
    offsets = ", ".join(
        f"sequence({shift}, {shift} + length(text) - {min_bytes})"
        for shift in sorted(shifts)
    )
    # Positions are only compared within a partition, and a segment is shorter than two windows.
    sorted_segments = segments.sortWithinPartitions("doc_id", "start")
    numbered = sorted_segments.withColumn(
        "origin", F.monotonically_increasing_id() % (1 << 33) * (2 * min_bytes)
    )
    seeds = numbered.selectExpr(
        "*", f"explode(array_distinct(concat({offsets}))) AS offset"
    ).selectExpr(
        "anchor",
        "doc_id",
        "start + offset AS start",
        "origin + offset AS position",
        f"substring(text, offset + 1, {prefix_lengths[0]}) AS seed",
    )
    ranked = _rerank(seeds, "seed")
    for current_length, next_length in pairwise(prefix_lengths):
        ranked = _rerank(
            _build_rank_pairs(ranked, next_length - current_length), "head", "tail"
        )
    return ranked.withColumn("stretch", F.expr(f"position DIV {2 * min_bytes}"))


def _rerank(positions: DataFrame, *key: str) -> DataFrame:
    """Assign the same rank to positions with the same ``key`` and anchor, and drop those with a unique rank."""
    key_window = Window.partitionBy(*key, "anchor")
    ranked = positions.withColumns(
        {
            "rank": F.min("position").over(key_window),
            "last": F.max("position").over(key_window),
        }
    )
    return ranked.where("rank < last").select(
        "anchor", "doc_id", "start", "position", "rank"
    )


def _build_rank_pairs(ranked: DataFrame, offset: int) -> DataFrame:
    """Pair each rank with the rank ``offset`` bytes later. Incomplete pairs mean a unique prefix and are dropped."""
    halves = ranked.selectExpr(
        "anchor",
        "doc_id",
        "start",
        f"stack(2, position, rank, NULL, position - {offset}, NULL, rank) AS (position, head, tail)",
    )
    pairs = halves.groupBy("position", "anchor").agg(
        *[F.min(c).alias(c) for c in ("doc_id", "start", "head", "tail")]
    )
    return pairs.where("head IS NOT NULL AND tail IS NOT NULL")


def _filter_candidate_segments(segments: DataFrame) -> DataFrame:
    """Keep segments that may contain a duplicate window or its first occurrence, and flag exact duplicate segments."""
    anchor_window = Window.partitionBy("anchor").orderBy("content", "doc_id", "start")
    unbounded_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    content = F.col("content")
    flagged = segments.withColumns(
        {
            "is_copy": content.isNull()
            | content.eqNullSafe(F.lag(content).over(anchor_window)),
            "contested": F.first(content).over(unbounded_window)
            != F.last(content).over(unbounded_window),
        }
    )
    candidates = flagged.where("is_copy OR contested")
    return candidates.selectExpr(
        "IF(is_copy, NULL, anchor) AS anchor", "doc_id", "start", "length", "is_copy"
    )


def _with_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    segments_by_doc = segments.groupBy("doc_id").agg(
        F.expr("collect_list(struct(anchor, start, length)) AS wanted")
    )
    substrings_expr = "transform(wanted, s -> struct(s.anchor, s.start, substring(text, s.start + 1, s.length)))"
    joined = texts.join(segments_by_doc.hint("merge"), "doc_id")
    return joined.selectExpr(
        "doc_id", f"inline({substrings_expr}) AS (anchor, start, text)"
    )


def _find_hot_anchors(texts: DataFrame, min_bytes: int) -> np.ndarray:
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(CROWD_SAMPLING)) == 0)
    segments = _split_into_segments(
        sample, min_bytes, ANCHOR_LENGTH_RATIOS[0], np.empty(0, np.uint64)
    ).select("anchor", "content")
    hot_anchors = (
        segments.distinct()
        .groupBy("anchor")
        .count()
        .where(F.col("count") >= MIN_HOT_ANCHOR_SAMPLES)
    )
    top_anchors = hot_anchors.orderBy(F.desc("count"), "anchor").limit(MAX_HOT_ANCHORS)
    return np.sort(
        np.array([row.anchor for row in top_anchors.collect()], np.int64).view(
            np.uint64
        )
    )


def _split_into_segments(
    texts: DataFrame, min_bytes: int, anchor_ratio: float, crowded: np.ndarray
) -> DataFrame:
    """Split ``(anchor, doc_id, start, text)`` rows into segments whose anchors subdivide the input buckets.

    A segment that is a duplicate within its batch gets a null ``content`` and a unique anchor.
    """
    anchor_bytes = math.ceil(min_bytes * anchor_ratio)

    def segment_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = _RollingHash(MAX_SLICE_BYTES + min_bytes)
        for batch in slice_text_batches(batches):
            data, bounds = from_binary(batch["text"])
            parent_anchors, ids, parent_starts = (
                batch[name].to_numpy() for name in ("anchor", "doc_id", "start")
            )
            for offset in range(0, len(data) - min_bytes + 1, MAX_SLICE_BYTES):
                hasher.load(data[offset : offset + MAX_SLICE_BYTES + min_bytes - 1])
                anchors, starts, ends = _find_segments(
                    hasher, bounds - offset, min_bytes, anchor_bytes, crowded
                )
                rows = np.searchsorted(bounds, starts + offset, "right") - 1
                shift = offset - bounds[rows] + parent_starts[rows]
                anchors = combine_hashes(anchors, parent_anchors[rows])
                fingerprints = hasher.spans(starts, ends)
                yield _merge_duplicate_segments(
                    anchors, fingerprints, rows, ids[rows], starts + shift, ends + shift
                )

    # Pre-aggregation depends on batch contents, so sort to keep batches deterministic across task retries.
    return texts.sortWithinPartitions("doc_id", "start").mapInArrow(
        segment_partition, _SEGMENT_SCHEMA
    )


def _find_segments(
    hasher: _RollingHash,
    bounds: np.ndarray,
    min_bytes: int,
    anchor_bytes: int,
    crowded: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's anchor, start and end.

    Ties between hashes go to the leftmost, and a segment ends when its anchor position changes. Equal windows have
    their anchors at the same relative offset, so they never fall in the same segment.
    """
    hashes_per_window = min_bytes - anchor_bytes + 1
    hashes = hasher.sliding(anchor_bytes)
    position_mask = np.uint64((1 << (MAX_SLICE_BYTES + min_bytes).bit_length()) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    is_split = np.append(mark_run_starts(minimizers), True)
    is_split[
        np.concatenate([bounds, bounds - min_bytes + 1]).clip(0, len(minimizers))
    ] = True
    splits = np.flatnonzero(is_split)
    within_text = (
        splits[:-1] + min_bytes <= bounds[np.searchsorted(bounds, splits[:-1], "right")]
    )
    starts = splits[:-1][within_text]
    window_counts = np.diff(splits)[within_text]
    anchors = mix64(hashes[minimizers[starts] & position_mask])

    is_hot = isin_sorted(anchors, crowded)
    fanout = np.where(is_hot, window_counts, 1)
    anchors = np.repeat(anchors, fanout)
    is_hot = np.repeat(is_hot, fanout)
    starts = ranges(starts, fanout)
    ends = starts + np.repeat(window_counts // fanout, fanout) + min_bytes - 1
    anchors[is_hot] = combine_hashes(
        anchors[is_hot], hasher.spans(starts[is_hot], ends[is_hot])
    )
    return anchors, starts, ends


def _merge_duplicate_segments(
    anchors: np.ndarray,
    fingerprints: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Pre-aggregate a batch: merge consecutive segments that duplicate earlier ones, and give them unique anchors."""
    order = np.lexsort((starts, ids, fingerprints))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~mark_run_starts(fingerprints[order], anchors[order])
    anchors = np.where(
        is_duplicate, combine_hashes(combine_hashes(anchors, ids), starts), anchors
    )
    is_run_start = ~is_duplicate | mark_run_starts(is_duplicate, rows)
    return pa.record_batch(
        {
            "anchor": anchors[is_run_start].view(np.int64),
            "content": pa.array(
                fingerprints[is_run_start].view(np.int64),
                mask=is_duplicate[is_run_start],
            ),
            "doc_id": ids[is_run_start],
            "start": starts[is_run_start].astype(np.int32),
            "length": (ends[np.roll(is_run_start, -1)] - starts[is_run_start]).astype(
                np.int32
            ),
        }
    )


class _RollingHash:
    """Computes polynomial hashes of arbitrary substrings of a byte buffer using prefix sums."""

    def __init__(self, capacity: int) -> None:
        self._powers = np.cumprod(np.full(capacity, GOLDEN_RATIO_64)) * GOLDEN_RATIO_64
        self._inverse_powers = np.cumprod(
            np.full(capacity, np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64)))
        )
        self._sums = np.zeros(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._powers[: len(data)], out=self._sums[1:])

    def sliding(self, length: int) -> np.ndarray:
        return (self._sums[length:] - self._sums[:-length]) * self._inverse_powers[
            : len(self._sums) - length
        ]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent spans and remove them from each text."""
    for batch in slice_text_batches(batches):
        data, bounds = from_binary(batch["text"])
        flat_spans = batch["spans"].flatten()
        rows = element_row_indices(
            lengths_to_bounds(batch["spans"].value_lengths().fill_null(0).to_numpy())
        )
        starts, ends = (
            flat_spans.field(name).to_numpy() + bounds[rows]
            for name in ("start", "end")
        )
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_span_start = mark_run_starts(rows) | (starts > np.roll(max_ends, 1))
        rows, starts, ends = (
            rows[is_span_start],
            starts[is_span_start],
            max_ends[np.roll(is_span_start, -1)],
        )

        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        span_bounds = np.searchsorted(rows, np.arange(len(bounds)))
        spans = pa.StructArray.from_arrays(
            [starts - bounds[rows], ends - bounds[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
                "kept": to_binary(
                    data[keep_mask],
                    lengths_to_bounds(
                        np.diff(bounds) - row_sums(ends - starts, span_bounds)
                    ),
                ),
            }
        )
