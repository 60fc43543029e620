"""Tests that every operator and pipeline stage handles dirty and empty input according to the corpus rules."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeweir.llm.corpus import freeing_shuffles
from lakeweir.llm.decontamination import flag_contaminated
from lakeweir.llm.deleted_interpolation import score_texts
from lakeweir.llm.licenses import find_licenses
from lakeweir.llm.mixing import describe_documents, sample_mixture
from lakeweir.llm.near_duplicates import cluster_near_duplicates
from lakeweir.llm.perplexity_filter import classify_by_perplexity
from lakeweir.llm.quality_rules import judge_documents
from lakeweir.llm.repeated_spans import remove_repeated_spans
from lakeweir.sources.datasets import read_dataset
from lakeweir.sources.scratch import create_literal_df, materialize
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df, generate_text
from tests.support.frames import assert_rows, collect_as_dicts

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMN_NAMES = (
    "kept n count n_tokens topic host key start pivot block _cell _salt a.b".split()
)
OPERATORS = {
    "language model": lambda spark, docs, _: score_texts(
        docs, F.col("doc_id") % 2 == 0
    ),
    "repeated spans": lambda spark, docs, _: remove_repeated_spans(docs),
    "mixture": lambda spark, docs, _: sample_mixture(describe_documents(docs)),
    "contamination": lambda spark, docs, data_dir: flag_contaminated(
        docs, read_dataset(spark, data_dir, "benchmark")
    ),
    "licenses": lambda spark, docs, _: find_licenses(docs),
    "perplexity": lambda spark, docs, _: classify_by_perplexity(
        docs, create_corpus_df(spark, [generate_text(1, 200)]), order=2
    ),
    "quality": lambda spark, docs, _: judge_documents(docs),
    "duplicates": lambda spark, docs, _: cluster_near_duplicates(docs),
    **dict(corpus_pipeline.STAGES),
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run every operator on a clean table, a dirty version of the same documents, and an empty table."""
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{generate_text(n % 9, 60)} All rights reserved." for n in range(12)],
        generate_text(1, 30_000),
    ]
    rows = [
        (n, text, ["en", "fr", None][n % 3], ["web", None][n % 4 == 1], None)
        for n, text in enumerate(texts)
    ]
    dirty_rows = [
        rows[0],
        rows[8],
        rows[8],
        (9, "A smaller text", "de", "other", 1),
        (None, texts[9], "en", "web", 1),
    ]
    clean_df, dirty_df = (
        create_literal_df(spark, data, DOCUMENT_SCHEMA).coalesce(2)
        for data in (rows, dirty_rows + rows)
    )
    input_dfs = [
        clean_df,
        dirty_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash"))),
        clean_df.limit(0),
    ]

    def run_operator(operator, df):
        return materialize(operator(spark, df, data_dir))

    with freeing_shuffles(spark), ThreadPoolExecutor(max_workers=6) as pool:
        materialized_dfs = list(map(materialize, input_dfs))
        return {
            name: [pool.submit(run_operator, operator, df) for df in materialized_dfs]
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_duplicate_ids_null_ids_and_conflicting_columns_do_not_affect_results(
    results, name
):
    clean_df, dirty_df, _ = (future.result() for future in results[name])
    assert not clean_df.isEmpty()
    assert_rows(dirty_df.select(clean_df.columns), collect_as_dicts(clean_df))


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output_with_same_schema(results, name):
    clean_df, _, empty_df = (future.result() for future in results[name])
    assert empty_df.isEmpty() and empty_df.dtypes == clean_df.dtypes


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filtering_stages_preserve_input_columns(results, name):
    filtered_df = results[name][1].result()
    assert filtered_df.columns == [
        column.split()[0] for column in DOCUMENT_SCHEMA.split(", ")
    ] + list(CONFLICTING_COLUMN_NAMES)
    assert {
        row[column]
        for row in collect_as_dicts(filtered_df)
        for column in CONFLICTING_COLUMN_NAMES
    } == {"clash"}
