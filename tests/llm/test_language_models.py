"""Both language models against textbook versions on Python dictionaries."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeweir.llm import kneser_ney, ngram_counts, plans
from lakeweir.llm.deleted_interpolation import maximize_likelihood, score_texts
from lakeweir.llm.perplexity_filter import (
    classify_by_perplexity,
    sample_trusted_documents,
)
from lakeweir.sources.scratch import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus_df,
    apply_random_edits,
    index_texts_by_id,
    generate_text,
    load_sample_texts,
    split_words,
)
from tests.support.frames import assert_rows, load, get_physical_plan, session_settings

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *[apply_random_edits(generate_text(n % 12, 80, 300), 25, n) for n in range(60)],
]
TEXTS += ["TA ri", "ta RI", generate_text(99, 20_000, 300)]


def extract_ngrams(text, order):
    tokens = ["<s> "] * (order - 1) + split_words(text, lower=True) + ["</s> "]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def compute_add_one_scores(texts, is_held_out):
    counts = Counter(
        ngram
        for doc_id, text in texts.items()
        if not is_held_out(doc_id)
        for ngram in extract_ngrams(text, 1)
    )
    total = counts.total()
    for doc_id, text in texts.items():
        token_counts = [counts[ngram] for ngram in extract_ngrams(text, 1)]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), total, score


def compute_interpolated_scores(texts, is_held_out):
    """Score texts with trigram deleted interpolation, fitting the weights by EM on every held-out token."""

    def count_ngrams_and_contexts(text):
        suffixes = [ngram[-n:] for ngram in extract_ngrams(text, 3) for n in (1, 2, 3)]
        return Counter(suffixes) + Counter((*ngram[:-1], None) for ngram in suffixes)

    def iter_token_estimates(text, excluded_counts):
        for ngram in extract_ngrams(text, 3):
            estimates, bucket = [1 / vocab_size], (0, 0)
            for n in (1, 2, 3):
                if (
                    context_count := counts[*ngram[-n:-1], None]
                    - excluded_counts[*ngram[-n:-1], None]
                ):
                    estimates.append(
                        (counts[ngram[-n:]] - excluded_counts[ngram[-n:]])
                        / context_count
                    )
                    bucket = (n, context_count.bit_length() if n > 1 else 0)
            yield bucket, estimates

    train_texts = [text for doc_id, text in texts.items() if not is_held_out(doc_id)]
    counts = sum(map(count_ngrams_and_contexts, train_texts), Counter())
    vocab_size = (
        len({ngram for text in train_texts for ngram in extract_ngrams(text, 1)}) + 1
    )
    held_out_estimates = defaultdict(list)
    weights = {}
    for text in train_texts:
        for bucket, estimates in iter_token_estimates(
            text, count_ngrams_and_contexts(text)
        ):
            held_out_estimates[bucket].append(estimates)
    for bucket, rows in held_out_estimates.items():
        rows = np.array(rows)
        weights[bucket] = initial_weights = np.full(bucket[0] + 1, 1 / (bucket[0] + 1))
        for _ in range(200):
            weighted_probs = rows * weights[bucket]
            weights[bucket] = (
                (weighted_probs / weighted_probs.sum(axis=1, keepdims=True)).sum(axis=0)
                + initial_weights
            ) / (len(rows) + 1)
    return {
        doc_id: sum(
            math.log10(np.average(row, weights=weights.get(bucket)))
            for bucket, row in iter_token_estimates(text, Counter())
        )
        for doc_id, text in texts.items()
    }


def fit_reference_kneser_ney(texts, order):
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounts = {}
    context_totals = Counter()
    backoff_mass = Counter()
    for n, order_counts in counts.items():
        counts_of_counts = Counter(order_counts.values())
        discounts[n] = (
            0,
            *kneser_ney.estimate_modified_discounts(
                [counts_of_counts[k] for k in (1, 2, 3, 4)]
            ),
        )
        for ngram, count in order_counts.items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[n][min(count, 3)]

    def compute_probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        count = counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not context_totals[context]:
            return compute_probability(ngram[1:])
        discounted = count - discounts[len(ngram)][min(count, 3)]
        return (
            discounted + backoff_mass[context] * compute_probability(ngram[1:])
        ) / context_totals[context]

    return compute_probability, [word for [word] in counts[1]]


def test_scores_match_reference_across_blocks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 2_000)
    scores_df = score_texts(create_corpus_df(spark, TEXTS), F.col("doc_id") % 5 != 0)
    texts = index_texts_by_id(TEXTS)
    is_held_out = lambda doc_id: doc_id % 5 == 0
    assert_rows(
        scores_df.select(*BASE_COLUMNS), compute_add_one_scores(texts, is_held_out)
    )
    scores = {
        doc_id: row["score"] for doc_id, row in collect_by_doc_id(scores_df).items()
    }
    assert scores == pytest.approx(
        compute_interpolated_scores(texts, is_held_out), rel=0.02
    )


def test_scoring_does_not_shuffle_blocks_or_counts(spark):
    assert "Exchange" not in get_physical_plan(
        score_texts(create_corpus_df(spark, TEXTS), F.lit(True))
    )


@pytest.mark.parametrize("most_buckets", ["1", "5"])
def test_edge_case_scores_are_independent_of_bucket_count(
    spark, monkeypatch, most_buckets
):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 1)
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a"),
        (2, "b a c"),
        (-3, None),
        (4, ""),
        (None, "a"),
        (5, "c a d"),
    ]
    with session_settings(
        spark, {"spark.sql.sources.bucketing.maxBuckets": most_buckets}
    ):
        scores_df = score_texts(
            create_literal_df(spark, rows, "doc_id long, text string"),
            F.col("doc_id") != 5,
        )
        texts = {1: "a b", 2: "b a c", -3: "", 4: "", 5: "c a d"}
        assert_rows(
            scores_df.select(*BASE_COLUMNS),
            compute_add_one_scores(texts, lambda doc_id: doc_id == 5),
        )


def test_log_probabilities_are_zero_without_training_documents(spark):
    scores_df = score_texts(
        create_corpus_df(spark, ["a b", None]), F.lit(None).cast("boolean")
    )
    assert_rows(scores_df, [(0, True, 3, 0, 0, 0.0, 0.0), (1, True, 1, 0, 0, 0.0, 0.0)])


def test_em_recovers_true_mixture_weights():
    estimates = np.array([[0.8, 0.1, 0.1], [0.1, 0.2, 0.7]])
    frequencies = 1e6 * np.array([0.3, 0.7]) @ estimates
    assert maximize_likelihood(
        estimates, frequencies, np.array([0.5, 0.5])
    ) == pytest.approx([0.3, 0.7], abs=1e-4)


def test_model_outperforms_baseline_on_held_out_sample_documents(spark, data_dir):
    scores_df = plans.language_model_scores(spark, data_dir)
    expected = compute_add_one_scores(
        load_sample_texts(data_dir),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2,
    )
    assert_rows(scores_df.select(*BASE_COLUMNS), expected)
    score, base_score = (
        scores_df.where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    )
    assert base_score < score < 0


@pytest.mark.parametrize("order", [1, 3])
def test_kneser_ney_matches_recursive_reference(spark, order, either_join):
    compute_probability, vocabulary = fit_reference_kneser_ney(TEXTS[:50], order)
    context = extract_ngrams(TEXTS[20], order)[5][:-1]
    assert sum(
        compute_probability((*context, word)) for word in [*vocabulary, "unknown"]
    ) == pytest.approx(1)

    model = kneser_ney.train(create_corpus_df(spark, TEXTS[:50]).fillna(""), order)
    rows_by_id = collect_by_doc_id(
        kneser_ney.compute_log_probabilities(
            create_corpus_df(spark, TEXTS).fillna(""), model
        )
    )
    for doc_id, text in index_texts_by_id(TEXTS).items():
        expected = [
            math.log10(compute_probability(ngram))
            for ngram in extract_ngrams(text, order)
        ]
        assert rows_by_id[doc_id]["n_tokens"] == len(expected)
        assert rows_by_id[doc_id]["log10_probability"] == pytest.approx(
            sum(expected), rel=1e-7
        )


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_modified_discounts([100, 50, 25, 10]) == pytest.approx(
        (0.5, 1.25, 2.2)
    )
    assert (
        kneser_ney.estimate_modified_discounts([9, 0, 0, 0])
        == kneser_ney.FALLBACK_DISCOUNTS
    )
    assert (
        kneser_ney.estimate_modified_discounts([9, 1, 50, 1])
        == kneser_ney.FALLBACK_DISCOUNTS
    )


def test_perplexity_threshold_is_per_language_and_keeps_ties(spark):
    # Synthetic texts with increasing numbers of out-of-vocabulary words; the second language starts at a much higher perplexity.
    rows = [(n, generate_text(1, 20) + " zzz" * n, "en") for n in range(10)]
    rows += [
        (10 + n, generate_text(1, 2) + " zzz" * (20 + 9 * n), None) for n in range(5)
    ]
    rows += [(20 + n, None, "fr") for n in range(5)]
    docs_df = create_literal_df(spark, rows, "doc_id long, text string, lang string")
    rows_by_id = collect_by_doc_id(
        classify_by_perplexity(
            docs_df,
            create_corpus_df(spark, [generate_text(1, 500), None]),
            keep_quantile=0.8,
        )
    )
    assert len(rows_by_id) == 20 and {
        doc_id for doc_id, row in rows_by_id.items() if not row["kept"]
    } == {8, 9, 14}


def test_keeps_all_documents_when_trusted_corpus_is_empty(spark):
    classified_df = classify_by_perplexity(
        create_corpus_df(spark, ["a b", ""]), create_corpus_df(spark, [])
    )
    assert_rows(
        classified_df, [(0, "en", 3, 1.0, 1.0, True), (1, "en", 1, 1.0, 1.0, True)]
    )


def test_trusted_sample_requires_unanimous_labels_and_respects_max_documents(spark):
    rows = [
        (0, 1),
        (0, 1),
        (1, 1),
        (1, 0),
        (2, None),
        (3, 0),
        (4, 1),
        (5, 1),
        (None, 1),
        (77, 1),
    ]
    docs_df = create_corpus_df(spark, "abcdef")
    labels_df = create_literal_df(spark, rows, "doc_id long, quality int")
    assert_rows(
        sample_trusted_documents(docs_df, labels_df), [(0, "a"), (4, "e"), (5, "f")]
    )
    assert sample_trusted_documents(docs_df, labels_df, max_documents=2).count() == 2


def test_perplexity_filter_separates_held_out_documents_by_quality(spark, data_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rows_by_id = collect_by_doc_id(
        classify_by_perplexity(
            docs_df,
            sample_trusted_documents(docs_df, labels_df.where("doc_id % 2 = 0")),
        )
    )
    held_out_labels = [
        label for label in load(data_dir, "labels") if label["doc_id"] % 2
    ]
    keep_rates = [
        np.mean(
            [
                rows_by_id[label["doc_id"]]["kept"]
                for label in held_out_labels
                if label["quality"] == q
            ]
        )
        for q in (0, 1)
    ]
    assert keep_rates[0] < 0.5 and keep_rates[1] > 0.95
