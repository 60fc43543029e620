"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakeweir.llm import near_duplicates, plans
from lakeweir.llm.near_duplicates import (
    cluster_near_duplicates,
    compute_min_max_signatures,
    build_shingle_sets,
)
from lakeweir.plans.listing import get_equivalent_sql
from lakeweir.sources.scratch import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    apply_random_edits,
    index_texts_by_id,
    generate_text,
    load_sample_texts,
    split_words,
)
from tests.support.frames import assert_matches_sql, assert_rows, collect_as_dicts


def find_near_duplicates_brute_force(texts, threshold_pct):
    shingle_sets = {}
    for doc_id, text in index_texts_by_id(texts).items():
        words = split_words(text, lower=True)
        shingle_sets[doc_id] = {
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if (
            overlap
            and 100 * overlap
            >= threshold_pct * (len(left_shingles) + len(right_shingles) - overlap)
            and right_id not in clusters[left_id]
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def make_sequential_text(start, n_shingles):
    return " ".join(f"w{n}" for n in range(start, start + n_shingles + 4))


def test_handles_threshold_boundary_transitive_matches_and_short_texts(
    spark, either_join
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(make_sequential_text(0, 100), make_sequential_text(0, 85)),
        *(make_sequential_text(200, 100), make_sequential_text(200, 84)),
        *[make_sequential_text(400 + 7 * step, 100) for step in (3, 0, 5, 1, 4, 2)],
        *("Two Words", "two\nwords", "two words more", "words two", "É", "é"),
        *("la " * 50, "LA " * 5),
        *(
            generate_text(1, 200_000),
            apply_random_edits(generate_text(1, 200_000), 500, 1),
        ),
    ]
    assert_rows(
        cluster_near_duplicates(create_corpus_df(spark, texts), 0.85),
        find_near_duplicates_brute_force(texts, 85),
    )


def test_splitting_large_groups_across_blocks_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_LOAD", 12_000)
    original = generate_text(1, 120)
    footer = generate_text(2, 70)
    texts = [apply_random_edits(original, 1 + n % 4, n) for n in range(120)]
    texts += [f"{generate_text(n, 5 + n % 25)} {footer}" for n in range(80)]
    texts += [texts[7]] * 100
    assert_rows(
        cluster_near_duplicates(create_corpus_df(spark, texts)),
        find_near_duplicates_brute_force(texts, 80),
    )


def test_tiles_cover_all_cross_cluster_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_LOAD", 5_000)
    members_df = create_literal_df(
        spark,
        [(0, n, 0) for n in range(60)],
        "pivot long, doc_id long, n_shingles long",
    )
    clusters_df = create_literal_df(
        spark, [(n, 20) for n in range(20, 60)], "node long, component long"
    )
    tiles = {}
    for row in collect_as_dicts(
        near_duplicates._assign_cross_cluster_tiles(members_df, clusters_df)
    ):
        tiles.setdefault(row["tile"], set()).add(row["doc_id"])
    covered_pairs = {
        pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)
    }
    assert covered_pairs >= {
        pair for pair in combinations(range(60), 2) if pair[0] < 20
    }
    assert max(map(len, tiles.values())) < 25


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    shingle_sets = build_shingle_sets(
        pa.array([make_sequential_text(0, 300), make_sequential_text(100, 300)]), 5
    )
    signatures = compute_min_max_signatures(shingle_sets, 4_000)
    for hashes in (signatures & np.uint64(2**32 - 1), signatures >> np.uint64(32)):
        assert np.mean(hashes[:, 0] == hashes[:, 1]) == pytest.approx(0.5, abs=0.03)


def test_matches_brute_force_on_sample_documents(spark, data_dir):
    clusters_df = plans.near_duplicate_classes(spark, data_dir)
    assert_rows(
        clusters_df, find_near_duplicates_brute_force(load_sample_texts(data_dir), 85)
    )
    assert_matches_sql(
        clusters_df, get_equivalent_sql(plans.near_duplicate_classes), data_dir
    )
