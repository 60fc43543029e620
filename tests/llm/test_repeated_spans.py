"""Test substring deduplication against a brute-force sliding window implementation."""

import hashlib
import random
import re

import pytest

from lakeweir.llm import plans, repeated_spans
from lakeweir.llm.repeated_spans import rank_windows, remove_repeated_spans
from lakeweir.sources.scratch import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    apply_random_edits,
    index_texts_by_id,
    generate_text,
    load_sample_texts,
)
from tests.support.frames import assert_rows, get_physical_plan


def find_repeated_spans_brute_force(texts, length):
    seen = set()
    for doc_id, text in sorted(index_texts_by_id(texts).items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def test_removes_repeats_at_length_threshold_within_and_across_documents(spark):
    passage = generate_text(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        "<" + passage[:99] + ">",
        "[" + passage[3:103] + "]",
        passage[:100] + passage[150:250],
        passage[:60],
        passage[60:130],
        "a" * 100,
        "b" * 101,
        "ab" * 400,
        "é" * 49 + "è" + "!",
        "é" * 49 + "è" + "?",
        apply_random_edits(passage, 2, 5),
        passage,
        "short copy",
        "short copy",
    ]
    assert_rows(
        remove_repeated_spans(create_corpus_df(spark, texts)),
        find_repeated_spans_brute_force(texts, 100),
    )


@pytest.mark.parametrize("length", [1, 7, 33, 67, 130])
def test_matches_brute_force_on_highly_repetitive_texts(spark, length):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab", k=rng.randint(1, length))) for _ in range(5)]
    texts = {
        rng.randint(-(2**62), 2**62): "".join(
            rng.choices(fragments, k=rng.randint(0, 14))
        )
        for _ in range(60)
    }
    assert_rows(
        remove_repeated_spans(create_corpus_df(spark, texts), length),
        find_repeated_spans_brute_force(texts, length),
    )


def test_splitting_hot_anchors_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CROWD_SAMPLING", 2)
    texts = [
        f"{generate_text(n, 12)} {generate_text(-1, 40)} {generate_text(n % 50, 12)}"
        for n in range(2, 300)
    ]
    docs_df = create_corpus_df(spark, texts)
    assert (
        len(
            repeated_spans._find_hot_anchors(
                docs_df.selectExpr("*", "0L AS anchor", "0 AS start"), 100
            )
        )
        > 0
    )
    assert_rows(
        remove_repeated_spans(docs_df), find_repeated_spans_brute_force(texts, 100)
    )


def test_finds_repeats_across_slice_boundaries(spark):
    long_text = generate_text(2, 190_000)
    boundary = repeated_spans.MAX_SLICE_BYTES
    texts = [
        long_text[boundary - 60 : boundary + 60],
        long_text + long_text[:150],
        long_text[boundary - 99 : boundary + 1],
    ]
    assert_rows(
        remove_repeated_spans(create_corpus_df(spark, texts)),
        find_repeated_spans_brute_force(texts, 100),
    )


def test_prefix_doubling_sorts_without_extra_shuffles(spark):
    input_df = create_literal_df(
        spark,
        [(1, 1, 0, b"x" * 100)],
        "anchor long, doc_id long, start int, text binary",
    )
    plan = get_physical_plan(rank_windows(input_df.repartition(4, "anchor"), 100))
    assert plan.count("Exchange") == 1 and plan.count("Window [") == 3


def test_matches_brute_force_on_sample_documents(spark, data_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in find_repeated_spans_brute_force(
            load_sample_texts(data_dir), 100
        )
    ]
    assert_rows(plans.repeated_span_removal(spark, data_dir), expected)
