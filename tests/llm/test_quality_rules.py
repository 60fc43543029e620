"""Test quality metrics against a pure Python reference and host-level filtering on synthetic hosts."""

import random
from collections import Counter

import pytest

from lakeweir.llm import plans
from lakeweir.llm.quality_rules import fit_beta_prior, judge_documents, extract_url_host
from lakeweir.plans.listing import get_equivalent_sql
from lakeweir.sources.scratch import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus_df,
    index_texts_by_id,
    generate_text,
    load_sample_texts,
    split_words,
)
from tests.support.frames import assert_matches_sql, assert_rows, load

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference(spark):
    # Synthetic low-quality texts and boundary cases for the thresholds.
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "a b\na b\n a b\n \n \na b\r\na b",
        "one two three four five ONE two three four five",
        "#*$%&|<> ! ?",
        "a b c d e " + " ".join(f"w{n}" for n in range(40)) + " a b c d e",
        "a b c d e " + " ".join(f"w{n}" for n in range(39)) + " a b c d e",
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9 10",
        " ".join("z" * 40 + str(n % 7) for n in range(30)),
        generate_text(1, 300_000),
    ]
    metrics_df = judge_documents(create_corpus_df(spark, texts, parts=1)).select(
        *METRIC_COLUMNS
    )
    assert_rows(
        metrics_df,
        [compute_expected_metrics(*row) for row in index_texts_by_id(texts).items()],
    )


def test_sample_documents_match_reference_metrics_and_labels(spark, data_dir):
    quality_df = plans.quality_verdicts(spark, data_dir)
    assert_rows(
        quality_df.select(*METRIC_COLUMNS),
        [compute_expected_metrics(*row) for row in load_sample_texts(data_dir).items()],
    )
    assert_matches_sql(quality_df, get_equivalent_sql(plans.quality_verdicts), data_dir)
    rows_by_id = collect_by_doc_id(quality_df)
    for label in load(data_dir, "labels"):
        result = rows_by_id[label["doc_id"]]
        assert result["kept"] == (label["quality"] == 1 and not result["base_failed"])


def test_high_failure_rate_rejects_large_host_but_not_small_host(spark, either_join):
    host_counts = {
        "farm": (90, 10),
        "tiny": (2, 1),
        None: (90, 10),
        "huge": (150, 1_350),
    }
    host_counts |= {f"site{n}": (n % 3, 20) for n in range(60)}
    pages = [
        (host, passes)
        for host, (n_failed, n_passed) in host_counts.items()
        for passes in [False] * n_failed + [True] * n_passed
    ]
    rows = [
        (doc_id, generate_text(doc_id, 30) if passes else "short", host)
        for doc_id, (host, passes) in enumerate(pages)
    ]
    rows_by_id = collect_by_doc_id(
        judge_documents(
            create_literal_df(spark, rows, "doc_id long, text string, source string")
        )
    )
    assert [rows_by_id[doc_id]["kept"] for doc_id in range(len(pages))] == [
        passes and host != "farm" for host, passes in pages
    ]
    failure_rates = {row["host"]: row["host_rate"] for row in rows_by_id.values()}
    assert (
        failure_rates["tiny"] < 0.5 < failure_rates["farm"] < 0.9
        and failure_rates[None] is None
    )


def test_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(3)
    doc_counts = [rng.randint(1, 60) for _ in range(20_000)]
    failure_rates = [rng.betavariate(2, 8) for _ in doc_counts]
    hosts = [
        (n_docs, sum(rng.random() < rate for _ in range(n_docs)))
        for n_docs, rate in zip(doc_counts, failure_rates)
    ]
    assert fit_beta_prior(
        create_literal_df(spark, hosts, "n_docs long, n_failed long")
    ) == pytest.approx((2, 8), rel=0.15)


@pytest.mark.parametrize(
    "hosts", [[], [(5, 0)], [(1, 0), (1, 1)], [(9, 9), (4, 4)], [(9, 9), (9, 0)]]
)
def test_beta_prior_handles_degenerate_host_counts(spark, hosts):
    prior = fit_beta_prior(
        create_literal_df(spark, hosts, "n_docs long, n_failed long")
    )
    assert min(prior) >= 0 and 2 <= sum(prior) <= 1_000


def test_extracts_hosts_from_urls(spark):
    rows = [
        (1, "", "https://WWW.Example.org:8080/a"),
        (2, "", "not a url"),
        (3, "", None),
    ]
    quality_df = judge_documents(
        create_literal_df(spark, rows, "doc_id int, text string, url string"),
        host=extract_url_host("url"),
    )
    assert_rows(
        quality_df.select("doc_id", "host"), [(1, "example.org"), (2, None), (3, None)]
    )
