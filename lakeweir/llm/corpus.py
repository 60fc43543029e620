"""The input contract for corpus operators: rows with an integer ``doc_id`` and a ``text`` column.

The **corpus rules** define how all operators handle edge cases:

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null id are dropped because they can't be referenced.
- Rows are deduplicated by id, keeping the greatest text and breaking ties on the other columns, descending.
- Columns that an operator doesn't use are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from lakeweir.functions.columns import quoted
from lakeweir.operators.joins import broadcast_if_small
from lakeweir.sources.scratch import MaterializedResult

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_documents(docs_df: DataFrame, **columns: Column) -> DataFrame:
    """Apply the corpus rules and select ``doc_id``, ``text`` and the given ``columns``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    extra_columns = [column.alias(name) for name, column in columns.items()]
    return deduplicate_by_id(docs_df).select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Return one row per non-null id, preserving all columns. Only ids are shuffled unless duplicates exist."""
    df = df.where(F.col(id_column).isNotNull())
    if df.groupBy(id_column).agg(F.count("*").alias("n")).where("n > 1").isEmpty():
        return df
    dtypes = {field.name: field.dataType for field in df.schema}
    tiebreakers = [
        name
        for name, dtype in dtypes.items()
        if isinstance(dtype, AtomicType) and dtype != VariantType()
    ]
    window = Window.partitionBy(id_column).orderBy(
        *[F.col(quoted(name)).desc() for name in (content_column, *tiebreakers)]
    )
    rank_column = f"place_{uuid.uuid4().hex}"
    return (
        df.withColumn(rank_column, F.row_number().over(window))
        .where(F.col(rank_column) == 1)
        .drop(rank_column)
    )


def filter_by_doc_ids(
    docs_df: DataFrame, ids_df: DataFrame | MaterializedResult
) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids_df``. Text isn't shuffled if ``ids_df`` is small enough to broadcast."""
    return docs_df.join(
        broadcast_if_small(ids_df.select("doc_id")), "doc_id", "left_semi"
    )


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id`` and drop those in ``rejected_df``, leaving all columns unchanged."""
    deduped_df = deduplicate_by_id(docs_df)
    rejected_ids_df = broadcast_if_small(rejected_df.select("doc_id"))
    return deduped_df.join(
        rejected_ids_df, deduped_df["doc_id"] == rejected_ids_df["doc_id"], "left_anti"
    )


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size with its class definitions. Each Python worker deserializes it once."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple[object, ...]:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
