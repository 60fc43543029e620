"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the retained documents with their columns unchanged. The ``lakeweir.llm.corpus`` conventions apply throughout:
null text is treated as empty, rows without an id are dropped, rows are deduplicated by id, extra columns are
preserved regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeweir.llm.corpus import exclude_documents
from lakeweir.llm.decontamination import find_leaks
from lakeweir.llm.mixing import describe_documents, sample_mixture
from lakeweir.llm.near_duplicates import cluster_near_duplicates
from lakeweir.llm.plans import export_tokens
from lakeweir.llm.quality_rules import judge_documents
from lakeweir.sources.datasets import dataset_path, read_dataset
from lakeweir.sources.scratch import new_folder, temporary_results

TOKEN_OUTPUT_SETTING = "spark.lakeweir.tokenOutput"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including empty ones) or come from a rejected source."""
    return exclude_documents(
        docs, judge_documents(docs, host="source").where("NOT kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by 5-word shingle similarity (>= 0.8) and keep the smallest id in each cluster."""
    return exclude_documents(
        docs,
        cluster_near_duplicates(docs, threshold=0.8, shingle_words=5).where("NOT kept"),
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` dataset in ``sf_dir``."""
    return exclude_documents(
        docs, find_leaks(docs, read_dataset(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balancing sources, languages and topics. A null source or language is its own group."""
    return exclude_documents(
        docs, sample_mixture(describe_documents(docs)).where("NOT sampled")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write ORC token files and return each document's position and checksum.

    Output goes to the new directory set by ``TOKEN_OUTPUT_SETTING``, defaulting to the cluster's shared directory.
    """
    return export_tokens(
        docs, spark.conf.get(TOKEN_OUTPUT_SETTING, None) or new_folder(spark, "tokens")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = new_folder(spark, name)
        with temporary_results():
            stage(spark, docs, sf_dir).write.parquet(
                dataset_path(stage_dir, "documents")
            )
        docs = read_dataset(spark, stage_dir, "documents")
    return docs
