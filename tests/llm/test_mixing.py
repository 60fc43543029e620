"""Test that raking meets all marginal targets simultaneously and sampling follows the fitted probabilities."""

import random
from collections import Counter

import pytest

from lakeweir.llm import mixing, plans
from lakeweir.llm.mixing import (
    Margin,
    describe_documents,
    report_margins,
    sample_mixture,
)
from lakeweir.sources.scratch import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus_df,
    apply_random_edits,
    index_texts_by_id,
    generate_text,
    split_words,
)
from tests.support.frames import assert_rows

DOC_METADATA_SCHEMA = (
    "doc_id long, source string, lang string, topic int, n_tokens long"
)
MARGINS = [
    Margin("source", {"books": 0.3, "absent": 0.1}, exponent=0),
    Margin("lang", {"en": 2, "fr": 2}),
    Margin("topic", {"0": 0.25}),
]


def compute_expected_tokens(rows_by_id, column):
    token_counts = Counter()
    for row in rows_by_id.values():
        token_counts[row[column]] += row["n_tokens"] * row["probability"]
    return token_counts


@pytest.fixture(scope="module")
def described(spark):
    """Return document metadata with correlated source, language and topic, so no single rescaling meets the targets."""
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [6, 2, 2])[0]
        lang = "en" if rng.random() < (0.85 if source == "web" else 0.4) else "fr"
        rows.append(
            (
                doc_id,
                source,
                lang,
                int(rng.random() < (0.3 if lang == "en" else 0.7)),
                rng.randint(1, 200),
            )
        )
    return create_literal_df(spark, rows, DOC_METADATA_SCHEMA)


def test_meets_all_margins_in_expectation_and_approximately_in_sample(described):
    rows_by_id = collect_by_doc_id(sample_mixture(described, MARGINS, token_share=0.3))
    token_budget = 0.3 * sum(row["n_tokens"] for row in rows_by_id.values())
    realized_rows = {
        doc_id: row | {"probability": row["sampled"]}
        for doc_id, row in rows_by_id.items()
    }
    target_shares = {
        "source": {"books": 0.3, "web": 0.35, None: 0.35},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": {0: 0.25, 1: 0.75},
    }
    for column, shares in target_shares.items():
        targets = {value: share * token_budget for value, share in shares.items()}
        assert compute_expected_tokens(rows_by_id, column) == pytest.approx(
            targets, rel=1e-4
        )
        assert compute_expected_tokens(realized_rows, column) == pytest.approx(
            targets, rel=0.08
        )


def test_sample_depends_on_seed_but_not_on_partitioning(described):
    baseline = collect_by_doc_id(sample_mixture(described, MARGINS))
    assert (
        collect_by_doc_id(sample_mixture(described.repartition(5), MARGINS)) == baseline
    )
    assert collect_by_doc_id(sample_mixture(described, MARGINS, seed=1)) != baseline


def test_distributed_fit_matches_local_fit(described, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SWEEPS", 2)
    local_result = collect_by_doc_id(sample_mixture(described, MARGINS))
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", 0)
    assert collect_by_doc_id(sample_mixture(described, MARGINS)) == local_result


def test_fully_samples_rare_values_and_excludes_zero_target_values(spark):
    rows = [
        (0, "rare", 10),
        (1, "web", 990),
        (2, "spam", 1_000),
        (3, "blank", None),
        (4, "rare", 0),
    ]
    margin = Margin("source", {"rare": 0.5, "spam": 0})
    rows_by_id = collect_by_doc_id(
        sample_mixture(
            create_literal_df(spark, rows, "doc_id long, source string, n_tokens long"),
            [margin],
        )
    )
    assert [rows_by_id[doc_id]["probability"] for doc_id in range(5)] == pytest.approx(
        [1, 500 / 990, 0, 0, 1]
    )


def test_margin_report_shows_unmet_targets(spark):
    rows = [
        (0, "rare", 10),
        (1, None, 400),
        (2, None, 100),
        (3, "spam", 1_490),
        (4, "blank", None),
    ]
    margins = [Margin("source", {"rare": 0.5, "spam": 0})]
    mixture_df = sample_mixture(
        create_literal_df(spark, rows, "doc_id long, source string, n_tokens long"),
        margins,
    )
    expected = [
        ("rare", 10, 500.0, 10.0, 10),
        (None, 500, 500.0, 500.0, 500),
        ("spam", 1_490, 0.0, 0.0, 0),
    ]
    assert_rows(
        report_margins(mixture_df, margins), [("source", *row) for row in expected]
    )
    assert_rows(report_margins(mixture_df.where("doc_id < 0"), margins), [])


def test_describe_documents_counts_words_and_assigns_similar_texts_to_same_topic(spark):
    originals = [generate_text(n, 400) for n in range(40)]
    texts = [
        *originals,
        *[apply_random_edits(text, 2, 0) for text in originals],
        *EDGE_CASE_TEXTS,
        generate_text(0, 300_000),
    ]
    rows_by_id = collect_by_doc_id(describe_documents(create_corpus_df(spark, texts)))
    assert {doc_id: row["n_tokens"] for doc_id, row in rows_by_id.items()} == {
        doc_id: len(split_words(text))
        for doc_id, text in index_texts_by_id(texts).items()
    }
    assert (
        sum(
            rows_by_id[doc_id]["topic"] == rows_by_id[doc_id + 40]["topic"]
            for doc_id in range(40)
        )
        >= 30
    )
    assert (
        len({row["topic"] for row in rows_by_id.values()}) >= 4
        and rows_by_id[80]["topic"] == 0
    )


def test_balanced_mixture_meets_targets_on_sample_corpus(spark, data_dir):
    rows_by_id = collect_by_doc_id(plans.balanced_mixture(spark, data_dir))
    full_corpus = {
        doc_id: row | {"probability": 1} for doc_id, row in rows_by_id.items()
    }
    for margin in mixing.BALANCED_MARGINS:
        token_counts = compute_expected_tokens(full_corpus, margin.column)
        scale = (
            0.5
            * token_counts.total()
            / sum(count**margin.exponent for count in token_counts.values())
        )
        targets = {
            value: scale * count**margin.exponent
            for value, count in token_counts.items()
        }
        assert compute_expected_tokens(rows_by_id, margin.column) == pytest.approx(
            targets, rel=1e-3
        )
