"""The corpus operators with their production settings, as functions of ``(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality). Plans write their output files to the cluster's shared directory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.llm.decontamination import flag_contaminated
from lakeweir.llm.deleted_interpolation import score_texts
from lakeweir.llm.licenses import find_licenses
from lakeweir.llm.mixing import describe_documents, sample_mixture
from lakeweir.llm.near_duplicates import cluster_near_duplicates
from lakeweir.llm.page_archive import archive_pages, list_archived_pages
from lakeweir.llm.perplexity_filter import (
    classify_by_perplexity,
    sample_trusted_documents,
)
from lakeweir.llm.quality_rules import judge_documents
from lakeweir.llm.repeated_spans import remove_repeated_spans
from lakeweir.llm.token_files import read_tokens, with_checksums, write_tokens
from lakeweir.sources.datasets import read_dataset
from lakeweir.sources.scratch import new_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC, with revisit records for duplicate payloads, and list the archived pages."""
    output_dir = new_folder(spark, "warc")
    archive_pages(read_dataset(spark, data_dir, "pages"), output_dir)
    return list_archived_pages(spark, output_dir)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on six sevenths of them."""
    in_training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_texts(read_dataset(spark, data_dir, "documents"), in_training)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 100 bytes or more, and summarize the removed and retained text per document."""
    return remove_repeated_spans(
        read_dataset(spark, data_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS LONG) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalanced across sources, languages and topics."""
    return sample_mixture(
        describe_documents(read_dataset(spark, data_dir, "documents"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains an exact or fuzzy match of a benchmark item."""
    return flag_contaminated(
        read_dataset(spark, data_dir, "documents"),
        read_dataset(spark, data_dir, "benchmark"),
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as ORC, and list each document's location and checksum from the files."""
    return export_tokens(
        read_dataset(spark, data_dir, "documents"), new_folder(spark, "tokens")
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license statements in all documents."""
    license_matches = find_licenses(read_dataset(spark, data_dir, "documents"))
    return license_matches.withColumn("differences", F.array_join("differences", "; "))


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the 90% of each language with the lowest perplexity under a model trained on trusted documents."""
    docs = read_dataset(spark, data_dir, "documents")
    return classify_by_perplexity(
        docs, sample_trusted_documents(docs, read_dataset(spark, data_dir, "labels"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules and the failure rate of its source."""
    return judge_documents(read_dataset(spark, data_dir, "documents"), host="source")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a Jaccard similarity of 0.85 or more, and keep the smallest id in each cluster."""
    return cluster_near_duplicates(
        read_dataset(spark, data_dir, "documents"), threshold=0.85
    )


def export_tokens(
    docs: DataFrame, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read them back with checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    write_tokens(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return with_checksums(read_tokens(docs.sparkSession, path))


PLANS = (
    archived_pages,
    quality_verdicts,
    perplexity_verdicts,
    language_model_scores,
    license_statements,
    near_duplicate_classes,
    repeated_span_removal,
    benchmark_contamination,
    balanced_mixture,
    token_shards,
)
