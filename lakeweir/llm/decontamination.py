"""Detect benchmark contamination in a corpus using word-level fuzzy matching.

Items are grouped by length, and each group is indexed with the LSH tables from ``lakeweir.llm.cgk``. Each task slides
every group's window over its texts one word at a time, looks up the LSH keys, and verifies candidates by exact
edit distance. A window is pruned only if it provably can't match: one edit changes at most three of an item's
word trigrams, which gives a lower bound on the trigrams a match must share.

The index is broadcast, so texts are never shuffled. Large benchmarks are processed in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.llm import cgk
from lakeweir.llm.alignment import find_best_alignments
from lakeweir.llm.arrays import (
    lengths_to_bounds,
    isin_sorted,
    ranges,
    mark_run_starts,
    slice_text_batches,
)
from lakeweir.llm.corpus import select_documents, broadcast_value
from lakeweir.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    split_words,
    window_hashes,
    count_remaining_words,
)
from lakeweir.operators.projection import union_all
from lakeweir.sources.scratch import materialize

BLOCK_BYTES = 2 << 20
MAX_PASSAGE_WORDS = 128
WINDOW_BATCH_SIZE = 20_000
# Ratio between the window sizes of adjacent groups.
_GROUP_LENGTH_RATIO = 1.25
_GRAM_SIZE = 3
_LEAK_COLUMNS = ("doc_id", "item_id", "edits", "first_word", "end_word")


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and target recall for leak detection.

    ``max_edit_rate`` is the fraction of an item's words that may be inserted, deleted or substituted. A copy with that
    many random edits is detected with probability at least ``recall``; exact copies are always detected. Items shorter
    than ``min_words`` must match an entire document, since substring matches would produce false positives.
    """

    max_edit_rate: float = 0.15
    recall: float = 0.99
    min_words: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_rate < 1
            and 0 < self.recall < 1
            and self.min_words >= _GRAM_SIZE
        ):
            raise ValueError(
                f"Rate and recall must lie between 0 and 1, and min_words be {_GRAM_SIZE} or more"
            )


class _PassageGroup(NamedTuple):
    """Passages of similar length. A match needs ``min_grams`` indexed trigrams within ``reach`` words of its start."""

    window: int
    reach: int
    min_grams: int
    walks: list[cgk.Walk]
    sorted_keys: np.ndarray
    key_passages: np.ndarray


class _BenchmarkIndex(NamedTuple):
    passages: Words
    item_ids: np.ndarray
    max_edits: np.ndarray
    sorted_grams: np.ndarray
    groups: list[_PassageGroup]
    short_items: dict[tuple[int, ...], set[int | None]]


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched item count, and closest ``item_id`` and edit distance."""
    texts_df = select_documents(docs_df)
    leaks_by_doc = _search_blocks(texts_df, benchmark_df, config).groupBy("doc_id")
    closest_df = leaks_by_doc.agg(
        F.expr("count(*) AS n_items"), F.expr("min(struct(edits, item_id)) AS closest")
    )
    return (
        texts_df.select("doc_id")
        .join(closest_df.hint("merge"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "closest IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.item_id",
            "closest.edits",
        )
    )


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, item_id, edits, first_word, end_word)`` for the best match of each item in each document.

    ``benchmark_df`` has a nullable, non-unique integer ``item_id`` and a ``text`` column; null or empty text never
    matches. Matching ignores case and ASCII punctuation, and word positions are zero-based. Items longer than
    ``MAX_PASSAGE_WORDS`` are split evenly into passages, and a match on any passage counts as a leak. The corpus
    rules in ``lakeweir.llm.corpus`` apply to ``docs_df``.
    """
    return _search_blocks(select_documents(docs_df), benchmark_df, config)


def _search_blocks(
    texts_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    items_df = (
        benchmark_df.selectExpr("CAST(item_id AS LONG) AS item_id", "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    n_blocks = math.ceil(
        (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / BLOCK_BYTES
    )
    leak_dfs = []
    for block in range(n_blocks):
        block_items = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()
        index = broadcast_value(
            texts_df.sparkSession, _build_index(block_items, config)
        )
        schema = ", ".join(f"{name} long" for name in _LEAK_COLUMNS)
        leak_dfs.append(
            materialize(
                texts_df.mapInArrow(partial(_search_batches, index=index), schema)
            )
        )
        index.destroy()
    best_df = (
        union_all(leak_dfs)
        .groupBy("doc_id", "item_id")
        .agg(F.expr("min(struct(edits, first_word, end_word)) AS best"))
    )
    return best_df.select("doc_id", "item_id", "best.*")


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> Words:
    return split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def _build_index(items: pa.Table, config: MatchConfig) -> _BenchmarkIndex:
    words = _tokenize(items["text"])
    lengths = np.diff(words.bounds)
    n_parts = np.where(lengths < config.min_words, 0, -(-lengths // MAX_PASSAGE_WORDS))
    item_rows = np.repeat(np.arange(len(n_parts)), n_parts)
    part_idx = ranges(np.zeros_like(n_parts), n_parts)
    starts, ends = (
        words.bounds[item_rows] + lengths[item_rows] * i // n_parts[item_rows]
        for i in (part_idx, part_idx + 1)
    )
    sizes = ends - starts
    passages = Words(words.hashes[ranges(starts, sizes)], lengths_to_bounds(sizes))
    max_edits = np.floor(sizes * config.max_edit_rate + 1e-9).astype(np.int64)
    ngram_hashes = window_hashes(passages.hashes, _GRAM_SIZE)[
        count_remaining_words(passages.bounds) >= _GRAM_SIZE
    ]
    size_buckets = np.floor(np.log(sizes) / math.log(_GROUP_LENGTH_RATIO))
    groups = [
        _build_group(
            passages, np.flatnonzero(size_buckets == bucket), max_edits, config
        )
        for bucket in np.unique(size_buckets)
    ]
    item_ids = np.array(items["item_id"].to_pylist(), object)[item_rows]
    short_items: dict[tuple[int, ...], set[int | None]] = {}
    for row in np.flatnonzero((0 < lengths) & (lengths < config.min_words)):
        short_items.setdefault(_get_word_hashes(words, row), set()).add(
            items["item_id"][row].as_py()
        )
    return _BenchmarkIndex(
        passages, item_ids, max_edits, np.sort(ngram_hashes), groups, short_items
    )


def _get_word_hashes(words: Words, row: int) -> tuple[int, ...]:
    return tuple(words.hashes[words.bounds[row] : words.bounds[row + 1]].tolist())


def _build_group(
    passages: Words, indices: np.ndarray, max_edits: np.ndarray, config: MatchConfig
) -> _PassageGroup:
    starts = passages.bounds[indices]
    sizes = np.diff(passages.bounds)[indices]
    edits = max_edits[indices]
    window = int(sizes.min())
    worst_case_length = max(zip((edits / sizes).tolist(), sizes.tolist()))[1]
    walks = cgk.sample_walks_for_recall(
        window, worst_case_length, int(edits.max()), config.recall, config.seed
    )
    keys = np.concatenate(
        [
            cgk.compute_lsh_keys(passages.hashes, starts, starts + window, walk).ravel()
            for walk in walks
        ]
    )
    order = np.argsort(keys)
    min_grams = (sizes - _GRAM_SIZE + 1 - _GRAM_SIZE * edits).min()
    return _PassageGroup(
        window,
        (sizes + edits).max(),
        min_grams,
        walks,
        keys[order],
        indices[order % len(indices)],
    )


def _search_batches(
    batches: Iterable[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 4 << 20):
        words = _tokenize(batch["text"])
        yield from _find_short_leaks(batch["doc_id"], words, index.value.short_items)
        is_indexed = isin_sorted(
            window_hashes(words.hashes, _GRAM_SIZE), index.value.sorted_grams
        )
        hit_positions = np.flatnonzero(is_indexed)
        for group in index.value.groups:
            viable_starts = _find_viable_starts(hit_positions, len(words.hashes), group)
            for offset in range(0, len(viable_starts), WINDOW_BATCH_SIZE):
                passage_ids, starts = _find_candidates(
                    words, viable_starts[offset : offset + WINDOW_BATCH_SIZE], group
                )
                yield from _verify_candidates(
                    batch["doc_id"], words, passage_ids, starts, index.value
                )


def _find_short_leaks(
    doc_ids: pa.Array,
    words: Words,
    short_items: Mapping[tuple[int, ...], set[int | None]],
) -> Iterator[pa.RecordBatch]:
    """Find exact whole-document matches for items too short for the LSH tables."""
    lengths = np.diff(words.bounds)
    leaks = [
        (doc_ids[row].as_py(), item_id, 0, 0, int(lengths[row]))
        for row in np.flatnonzero(np.isin(lengths, list(set(map(len, short_items)))))
        for item_id in short_items.get(_get_word_hashes(words, row), ())
    ]
    if leaks:
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*leaks)],
            names=_LEAK_COLUMNS,
        )


def _find_viable_starts(
    hit_positions: np.ndarray, n_words: int, group: _PassageGroup
) -> np.ndarray:
    """Return start positions with at least ``group.min_grams`` indexed trigrams in the next ``group.reach`` words."""
    if group.min_grams < 1:
        return np.arange(n_words)
    last_hits = hit_positions[group.min_grams - 1 :]
    first_hits = hit_positions[: len(last_hits)]
    min_starts = np.maximum(
        last_hits - group.reach + _GRAM_SIZE, np.concatenate([[0], first_hits + 1])[:-1]
    )
    return ranges(min_starts, np.maximum(first_hits + 1 - min_starts, 0))


def _find_candidates(
    words: Words, starts: np.ndarray, group: _PassageGroup
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (passage id, window start) pairs that collide in any LSH table, sorted by passage id."""
    ends = np.minimum(
        starts + group.window,
        words.bounds[np.searchsorted(words.bounds, starts, "right")],
    )
    pairs = np.empty(0, np.int64)
    for walk in group.walks:
        keys = cgk.compute_lsh_keys(words.hashes, starts, ends, walk).ravel()
        hits = np.flatnonzero(isin_sorted(keys, group.sorted_keys))
        lo, hi = (
            np.searchsorted(group.sorted_keys, keys[hits], side)
            for side in ("left", "right")
        )
        passage_ids = group.key_passages[ranges(lo, hi - lo)]
        pairs = np.union1d(
            pairs, passage_ids << 32 | np.repeat(starts[hits % len(starts)], hi - lo)
        )
    return np.divmod(pairs, 1 << 32)


def _verify_candidates(
    doc_ids: pa.Array,
    words: Words,
    passage_ids: np.ndarray,
    starts: np.ndarray,
    index: _BenchmarkIndex,
) -> Iterator[pa.RecordBatch]:
    """Align each passage with the text around its candidate windows; nearby windows are verified together."""
    for lo, hi in pairwise(
        np.flatnonzero(np.append(mark_run_starts(passage_ids), True))
    ):
        passage_id = passage_ids[lo]
        passage = index.passages.hashes[
            index.passages.bounds[passage_id] : index.passages.bounds[passage_id + 1]
        ]
        max_edits = index.max_edits[passage_id]
        stride = len(passage) // 2
        rows = np.searchsorted(words.bounds, starts[lo:hi], "right") - 1
        region_starts = starts[lo:hi] - (starts[lo:hi] - words.bounds[rows]) % stride
        rows = rows[mark_run_starts(region_starts)]
        region_starts = region_starts[mark_run_starts(region_starts)]
        region_starts = np.maximum(region_starts - max_edits, words.bounds[rows])
        positions = region_starts[:, None] + np.arange(
            stride + len(passage) + 3 * max_edits
        )
        regions = words.hashes.take(positions, mode="clip") * (
            positions < words.bounds[rows + 1, None]
        )
        edits, match_starts, match_ends = find_best_alignments(passage, regions)
        if (edits <= max_edits).any():
            leaks = {
                "doc_id": doc_ids.take(rows),
                "item_id": pa.repeat(
                    pa.scalar(index.item_ids[passage_id], pa.int64()), len(rows)
                ),
                "edits": edits,
                "first_word": region_starts - words.bounds[rows] + match_starts,
                "end_word": region_starts - words.bounds[rows] + match_ends,
            }
            yield pa.record_batch(leaks).filter(edits <= max_edits)
