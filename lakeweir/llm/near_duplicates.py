"""Near-duplicate clustering with min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

1. Documents with identical shingle sets are deduplicated, with the smallest id as the canonical document.
2. Each permutation of the shingles gives two signature values, its minimum and its maximum. Documents that match
   on a whole band of the signature share an LSH bucket.
3. A bucket's smallest document id is its **pivot**, and all buckets with the same pivot form a **neighbourhood**.
   Every candidate pair therefore shares a neighbourhood, without the pairs ever being enumerated.
4. A neighbourhood is partitioned into **blocks** of bounded size. A task compares a block's full shingle sets with
   one matrix product and returns a spanning forest of its similarity graph.
5. Across the blocks of a large neighbourhood, documents are compared only if they are still in different clusters
   and share enough shingles to reach the threshold. Each task compares one pair of blocks, called a **tile**.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.arrays import (
    lengths_to_bounds,
    combine_hashes,
    mix64,
    element_row_indices,
    row_sums,
    mark_run_starts,
    slice_text_batches,
    to_lists,
)
from lakeweir.llm.corpus import filter_by_doc_ids, select_documents
from lakeweir.llm.words import Words, split_words, window_hashes, count_remaining_words
from lakeweir.operators.graph import connected_components
from lakeweir.operators.joins import lookup_join
from lakeweir.sources.scratch import materialize, save

PERMUTATIONS_PER_BAND = 3
# Target block size in shingles. Each document adds a fixed overhead, which also bounds the documents per block.
BLOCK_LOAD = 600_000
DOCUMENT_LOAD = 1_000
_MATRIX_COLUMNS = 4_096


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    false_negative_rate: float = 1e-7,
) -> DataFrame:
    """Return each document's ``n_shingles``, the smallest id in its cluster as ``component_id``, and ``kept``.

    Two documents match if the Jaccard similarity of their sets of word shingles, after ASCII lowercasing, is at least
    ``threshold``. Every match is verified on the full sets; a pair exactly at the threshold is missed with a
    probability of about ``false_negative_rate``. A text shorter than a shingle counts as a single shingle, and one
    without words matches nothing. The corpus rules of ``lakeweir.llm.corpus`` apply.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_documents(docs)
    compute_signatures = partial(
        _compute_batch_signatures,
        shingle_words=shingle_words,
        bands=compute_num_bands(threshold, false_negative_rate),
    )
    signatures = materialize(
        texts.mapInArrow(
            compute_signatures,
            "doc_id long, n_shingles long, digest array<long>, bands array<long>",
        )
    )
    with_canonical_id = lookup_join(
        signatures,
        _min_id_per_shared_key(signatures.where("n_shingles > 0"), "digest"),
        ["digest"],
        "left",
    )
    with_canonical_id = with_canonical_id.selectExpr(
        "doc_id", "n_shingles", "bands", "coalesce(smallest, doc_id) AS original"
    )

    members = save(
        _build_neighbourhoods(with_canonical_id.where("doc_id = original")),
        crowded=F.expr("count_if(blocks > 1)"),
    )
    member_texts = filter_by_doc_ids(texts, members)
    blocks = members.rows.selectExpr(
        "doc_id", "pivot", "pmod(xxhash64(pivot, doc_id), blocks) AS tile"
    )
    clusters = connected_components(
        _find_duplicate_edges(blocks, member_texts, min_similarity, shingle_words)
    )
    if members.totals["crowded"]:
        multi_block_members = members.where("blocks > 1")
        candidates = _prune_candidates(
            multi_block_members.rows,
            filter_by_doc_ids(texts, multi_block_members),
            min_similarity,
            shingle_words,
        )
        tiles = save(_assign_cross_cluster_tiles(candidates, clusters), n=F.count("*"))
        if tiles.totals["n"]:
            known_edges = clusters.where("node <> component").selectExpr(
                "component AS src", "node AS dst"
            )
            new_edges = _find_duplicate_edges(
                tiles.rows, member_texts, min_similarity, shingle_words
            )
            clusters = connected_components(known_edges.unionByName(new_edges))

    return lookup_join(
        with_canonical_id,
        clusters.withColumnRenamed("node", "original"),
        ["original"],
        "left",
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, original) AS component_id",
        "doc_id = coalesce(component, original) AS kept",
    )


def compute_num_bands(threshold: float, false_negative_rate: float) -> int:
    """Return the number of LSH bands needed to stay within ``false_negative_rate`` for pairs at the threshold."""
    band_match_probability = threshold ** (2 * PERMUTATIONS_PER_BAND)
    return (
        1
        if band_match_probability == 1
        else math.ceil(
            math.log(false_negative_rate) / math.log1p(-band_match_probability)
        )
    )


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> Words:
    """Return the sorted distinct shingle hashes of every text."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    shingles = window_hashes(words.hashes, shingle_words)
    is_start = count_remaining_words(words.bounds) >= shingle_words
    for length in np.unique(lengths[(0 < lengths) & (lengths < shingle_words)]):
        text_starts = words.bounds[:-1][lengths == length]
        short_text_hashes = words.hashes[
            text_starts[:, None] + np.arange(length)
        ].ravel()
        shingles[text_starts], is_start[text_starts] = (
            window_hashes(short_text_hashes, length)[::length],
            True,
        )
    shingles = shingles[is_start]
    bounds = lengths_to_bounds(row_sums(is_start, words.bounds))
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_first = mark_run_starts(shingles, element_row_indices(bounds))
    return Words(shingles[is_first], lengths_to_bounds(row_sums(is_first, bounds)))


def compute_min_max_signatures(
    shingle_sets: Words, num_permutations: int
) -> np.ndarray:
    """Return packed 32-bit minimum and maximum hashes, with a row per permutation and a column per non-empty set."""
    values = shingle_sets.hashes.astype(np.uint32)
    set_starts = shingle_sets.bounds[:-1][np.diff(shingle_sets.bounds) > 0]
    signatures = np.empty((num_permutations, len(set_starts), 2), np.uint32)
    permuted = np.empty_like(values)
    # The values are already hashed, so multiplying by an odd number is enough to permute them.
    for signature, multiplier in zip(
        signatures, mix64(np.arange(1, num_permutations + 1)).astype(np.uint32) | 1
    ):
        np.multiply(values, multiplier, out=permuted)
        signature[:, 0], signature[:, 1] = np.minimum.reduceat(
            permuted, set_starts
        ), np.maximum.reduceat(permuted, set_starts)
    return signatures.view(np.uint64)[:, :, 0]


def _compute_batch_signatures(
    batches: Iterable[pa.RecordBatch], shingle_words: int, bands: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        sizes = np.diff(shingle_sets.bounds)
        band_keys = np.arange(bands, dtype=np.uint64)[:, None]
        for part in np.split(
            compute_min_max_signatures(shingle_sets, bands * PERMUTATIONS_PER_BAND),
            PERMUTATIONS_PER_BAND,
        ):
            band_keys = combine_hashes(band_keys, part)
        digests = np.column_stack(
            [
                row_sums(part, shingle_sets.bounds, np.uint64)
                for part in (shingle_sets.hashes, mix64(shingle_sets.hashes))
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": to_lists(
                    digests.ravel().view(np.int64),
                    2 * np.arange(len(shingle_sets.bounds)),
                ),
                "bands": to_lists(
                    band_keys.T.ravel().view(np.int64),
                    lengths_to_bounds(bands * (sizes > 0)),
                ),
            }
        )


def _min_id_per_shared_key(rows: DataFrame, key: str) -> DataFrame:
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest")
    )
    return id_ranges.where("smallest < largest").drop("largest")


def _build_neighbourhoods(signed: DataFrame) -> DataFrame:
    """Return ``(pivot, doc_id, n_shingles)`` for every member, and how many ``blocks`` the neighbourhood needs."""
    bucket_entries = signed.select(
        "doc_id", "n_shingles", F.explode("bands").alias("bucket")
    )
    collisions = lookup_join(
        bucket_entries, _min_id_per_shared_key(bucket_entries, "bucket"), ["bucket"]
    )
    members = materialize(
        collisions.selectExpr("smallest AS pivot", "doc_id", "n_shingles").distinct()
    )
    block_counts = members.groupBy("pivot").agg(
        F.expr(f"ceil(sum(n_shingles + {DOCUMENT_LOAD}) / {BLOCK_LOAD}) AS blocks")
    )
    return lookup_join(
        members, block_counts.where("blocks > 1"), ["pivot"], "left"
    ).fillna({"blocks": 1})


def _prune_candidates(
    members: DataFrame, texts: DataFrame, min_similarity: Fraction, shingle_words: int
) -> DataFrame:
    """Drop members with too many unshared shingles to reach ``min_similarity`` with any other document.

    This eliminates the large buckets of unrelated texts that only have a passage in common.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            doc_ids = batch["doc_id"].take(element_row_indices(shingle_sets.bounds))
            yield pa.record_batch(
                {"doc_id": doc_ids, "shingle": shingle_sets.hashes.view(np.int64)}
            )

    shingles = texts.mapInArrow(explode_shingles, "doc_id long, shingle long")
    unshared = (
        shingles.groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.expr("count(*) AS n"))
        .where("n = 1")
    )
    with_counts = members.join(
        unshared.groupBy("doc_id").agg(F.expr("count(*) AS own")).hint("merge"),
        "doc_id",
        "left",
    )
    n_shared = F.col("n_shingles") - F.zeroifnull("own")
    return with_counts.where(
        n_shared * min_similarity.denominator
        >= F.col("n_shingles") * min_similarity.numerator
    )


def _assign_cross_cluster_tiles(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign members to tiles (block pairs) so that any two share a tile unless both are in the largest cluster."""
    labelled = materialize(
        members.join(
            clusters.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left"
        ).selectExpr(
            "pivot",
            "doc_id",
            "coalesce(component, doc_id) AS component",
            f"n_shingles + {DOCUMENT_LOAD} AS load",
        )
    )
    cluster_loads = labelled.groupBy("pivot", "component").agg(
        F.sum("load").alias("load")
    )
    pivot_loads = cluster_loads.groupBy("pivot").agg(
        F.expr("max(struct(load, component)) AS main"), F.expr("sum(load) AS load")
    )
    block_counts = pivot_loads.where("load > main.load").selectExpr(
        "pivot",
        "main.component AS main",
        f"ceil((load - main.load) / {BLOCK_LOAD}) AS outer_blocks",
        f"ceil(main.load / {BLOCK_LOAD}) AS main_blocks",
    )
    assignments = lookup_join(labelled, block_counts, ["pivot"]).selectExpr(
        "pivot",
        "doc_id",
        """IF(component = main,
              outer_blocks + pmod(xxhash64(doc_id), main_blocks),
              pmod(xxhash64(doc_id), outer_blocks)) AS block""",
        "explode(sequence(0, outer_blocks + IF(component = main, 0, main_blocks) - 1)) AS partner",
    )
    tile_expr = (
        "shiftleft(least(block, partner), 32) + greatest(block, partner) AS tile"
    )
    return assignments.selectExpr("pivot", "doc_id", tile_expr)


def _find_duplicate_edges(
    tiles: DataFrame, texts: DataFrame, min_similarity: Fraction, shingle_words: int
) -> DataFrame:
    """Return the ``(src, dst)`` edges of a forest that spans the verified matches within each tile."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        # Sort by id so that a retried task returns the same forest.
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        roots = _find_component_roots(
            _build_adjacency_matrix(
                build_shingle_sets(tile["text"], shingle_words), min_similarity
            )
        )
        return pa.table({"src": ids[roots], "dst": ids}).filter(ids[roots] != ids)

    tiles_with_text = tiles.join(texts.hint("merge"), "doc_id")
    return tiles_with_text.groupBy("pivot", "tile").applyInArrow(
        build_spanning_forest, "src long, dst long"
    )


def _build_adjacency_matrix(
    shingle_sets: Words, min_similarity: Fraction
) -> np.ndarray:
    """Flag the pairs of sets that reach ``min_similarity``, using an incidence matrix of the shared shingles."""
    sizes = np.diff(shingle_sets.bounds)
    sort_indices = np.argsort(shingle_sets.hashes)
    is_first = mark_run_starts(shingle_sets.hashes[sort_indices])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = element_row_indices(shingle_sets.bounds)[sort_indices[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_bounds = np.flatnonzero(
        np.append(mark_run_starts(columns // _MATRIX_COLUMNS), True)
    )
    for start, stop in pairwise(chunk_bounds):
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return (
        intersection_sizes * min_similarity.denominator
        >= (sizes[:, None] + sizes - intersection_sizes) * min_similarity.numerator
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given an adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.minimum(
            roots, np.where(adjacency, roots, len(roots)).min(axis=1)
        )
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
