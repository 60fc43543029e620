"""A quality classifier that rejects documents with high perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.columns import ColumnOrName, as_column
from lakeweir.llm import kneser_ney
from lakeweir.llm.corpus import filter_by_doc_ids, select_documents
from lakeweir.operators.joins import lookup_join
from lakeweir.sources.scratch import materialize

# Log10 perplexity is quantized in steps of 0.001, so an exact quantile needs few counters.
STEPS_PER_DECADE = 1_000


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 2_000
) -> DataFrame:
    """Sample up to ``max_documents`` of the documents labelled with ``quality`` 1, by a hash of their ids.

    A document with any other label, including null, is not trusted.
    """
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(F.expr("every(quality <=> 1) AS trusted"))
        .where("trusted")
    )
    matched_ids = trusted_ids.join(
        docs.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    return filter_by_doc_ids(
        select_documents(docs),
        matched_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents),
    )


def classify_by_perplexity(
    docs: DataFrame,
    trusted_docs: DataFrame,
    language: ColumnOrName = "lang",
    keep_quantile: float = 0.9,
    order: int = 3,
) -> DataFrame:
    """Classify documents by perplexity under a Kneser-Ney model trained on the ``text`` of ``trusted_docs``.

    Returns ``lang``, ``n_tokens``, ``perplexity``, the language's ``max_perplexity`` and ``kept``. The threshold is
    the ``keep_quantile`` of all documents in the language, so a language with little trusted text isn't penalized.
    Documents at or below the threshold are kept, and a null language forms its own group. An empty text is scored on
    its EOS token. Without trusted text every perplexity is 1. The corpus rules of ``lakeweir.llm.corpus`` apply.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("keep_quantile must be above 0 and at most 1")
    texts = select_documents(docs, lang=as_column(language).cast("string"))
    model = kneser_ney.train(
        trusted_docs.selectExpr("coalesce(text, '') AS text"), order
    )
    log_probabilities = kneser_ney.compute_log_probabilities(texts, model)
    scored_docs = materialize(
        log_probabilities.join(texts.drop("text").hint("merge"), "doc_id").selectExpr(
            "doc_id",
            "array(lang) AS language",
            "n_tokens",
            "power(10, -log10_probability / n_tokens) AS perplexity",
            f"ceil(-log10_probability / n_tokens * {STEPS_PER_DECADE}) AS step",
        )
    )
    threshold_step = F.expr(
        f"percentile_disc({keep_quantile}) WITHIN GROUP (ORDER BY step) AS last_step"
    )
    return lookup_join(
        scored_docs, scored_docs.groupBy("language").agg(threshold_step), ["language"]
    ).selectExpr(
        "doc_id",
        "language[0] AS lang",
        "n_tokens",
        "perplexity",
        f"power(10, last_step / {STEPS_PER_DECADE}) AS max_perplexity",
        "step <= last_step AS kept",
    )
