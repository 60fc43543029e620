"""Test benchmark leak detection against a reference edit distance implementation."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeweir.llm import decontamination, plans
from lakeweir.llm.alignment import find_best_alignments
from lakeweir.llm.decontamination import MatchConfig, find_leaks, flag_contaminated
from lakeweir.sources.scratch import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus_df,
    apply_random_edits,
    generate_text,
    load_sample_texts,
)
from tests.support.frames import assert_rows, collect_as_dicts, load


def create_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id int, text string")


def compute_edit_distances(passage, text, anywhere=True):
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, passage_word in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=8),
    st.lists(st.integers(1, 3), max_size=14),
)
def test_alignment_minimizes_edit_distance(passage, text):
    [edits], [start], [end] = find_best_alignments(np.array(passage), np.array([text]))
    assert (
        edits
        == min(compute_edit_distances(passage, text))
        == compute_edit_distances(passage, text[start:end], anywhere=False)[-1]
    )


def test_finds_edited_copies_at_target_recall_without_false_positives(spark):
    rng = random.Random(1)
    items = [generate_text(1_000 + n, rng.randint(8, 90)) for n in range(100)]
    texts, expected = [], {}
    for doc_id in range(500):
        item_words = items[doc_id % 100].split()
        max_edits = int(0.15 * len(item_words))
        edited_copy = apply_random_edits(
            " ".join(item_words), max_edits + 3 * (doc_id >= 400), doc_id
        )
        texts.append(
            f"{generate_text(doc_id, rng.randint(0, 30))} {edited_copy} {generate_text(-doc_id - 500, rng.randint(0, 30))}"
        )
        if (
            edits := min(compute_edit_distances(item_words, texts[-1].split()))
        ) <= max_edits:
            expected[doc_id, doc_id % 100] = edits
    leaks = collect_as_dicts(
        find_leaks(
            create_corpus_df(spark, texts), create_benchmark_df(spark, enumerate(items))
        )
    )
    actual = {(leak["doc_id"], leak["item_id"]): leak["edits"] for leak in leaks}
    assert actual.items() <= expected.items() and len(expected) >= 400
    assert len(actual) >= 0.99 * len(expected)


def test_handles_edge_case_items_and_texts_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1_000)
    question = "Which École, of those listed, has the most pupils in 2020?"
    long_item = generate_text(1, 300)
    items = [(1, question), (1, question), (2, question), (3, long_item)]
    items += [(4, "too short"), (5, None), (None, generate_text(2, 9))]
    texts = [
        "Q: which ÉCOLE of those\nlisted has the most pupils in 2020",
        f"{generate_text(3, 250_000)} {question} {question}",
        " ".join(long_item.split()[100:200]),
        generate_text(2, 9),
        "too short",
        "Which École, of those listed,",
        "has the most pupils in 2020?",
        *EDGE_CASE_TEXTS,
    ]
    expected = [(0, n, 0, 1, 12) for n in (1, 2)] + [
        (1, n, 0, 250_000, 250_011) for n in (1, 2)
    ]
    leaks_df = find_leaks(
        create_corpus_df(spark, texts, parts=1).sortWithinPartitions("doc_id"),
        create_benchmark_df(spark, items),
    )
    assert_rows(
        leaks_df, [*expected, (2, 3, 0, 0, 100), (3, None, 0, 0, 9), (4, 4, 0, 0, 2)]
    )


def test_short_items_only_match_whole_documents(spark):
    benchmark_df = create_benchmark_df(
        spark, [(1, "What is 2 + 2?"), (None, "what is 2 2"), (2, "Yes"), (3, "?!")]
    )
    texts = [
        "WHAT is 2+2",
        "Tell me: what is 2 + 2?",
        "Is what 2 + 2?",
        "yes.",
        "yes yes",
        "?!",
        *EDGE_CASE_TEXTS,
    ]
    assert_rows(
        find_leaks(create_corpus_df(spark, texts), benchmark_df),
        [(0, 1, 0, 0, 4), (0, None, 0, 0, 4), (3, 2, 0, 0, 1)],
    )


def test_searches_all_windows_when_edit_rate_exceeds_trigram_bound(spark):
    item_words = [f"w{n}" for n in range(30)]
    edited_copy = " ".join(
        "other" if n % 3 == 2 else word for n, word in enumerate(item_words)
    )
    leaks_df = find_leaks(
        create_corpus_df(spark, [edited_copy, generate_text(1, 99)]),
        create_benchmark_df(spark, [(7, " ".join(item_words))]),
        MatchConfig(0.34),
    )
    assert_rows(leaks_df.select("doc_id", "edits"), [(0, 10)])


def test_empty_benchmark_flags_no_documents(spark):
    assert_rows(
        flag_contaminated(
            create_corpus_df(spark, [generate_text(1, 50)]),
            create_benchmark_df(spark, []),
        ),
        [(0, False, 0, None, None)],
    )


@pytest.mark.parametrize(
    "setting", [{"recall": 1}, {"max_edit_rate": 1}, {"min_words": 1}]
)
def test_match_config_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        MatchConfig(**setting)


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, data_dir):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = [normalize_text(item["text"]) for item in load(data_dir, "benchmark")]
    expected_ids = {
        doc_id
        for doc_id, text in load_sample_texts(data_dir).items()
        if any(map(normalize_text(text).__contains__, items))
    }
    rows_by_id = collect_by_doc_id(plans.benchmark_contamination(spark, data_dir))
    assert (
        expected_ids
        and {doc_id for doc_id, row in rows_by_id.items() if row["contaminated"]}
        == expected_ids
    )
