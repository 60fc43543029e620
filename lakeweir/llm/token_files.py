"""Store token ids in ORC files for parallel reads during training and for point lookups by document id.

Each row is a document. The files, or **shards**, are range-partitioned by document id and identified by their first
id. ORC stores the token arrays with integer run-length encoding in stripes that can be read independently. Each
stripe has a row index with the id range and a Bloom filter for every row group, so a lookup by id decodes only the
matching row groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeweir.llm.arrays import lengths_to_bounds, slice_text_batches, to_lists
from lakeweir.llm.corpus import select_documents, freeing_shuffles, broadcast_value
from lakeweir.llm.tokenizing import Encoder
from lakeweir.operators.joins import lookup_join
from lakeweir.sources.files import escape_glob

ENCODE_BYTES = 4 << 20

_TOKEN_SCHEMA = (
    "doc_id long, shard long, shard_offset long, n_tokens long, ids array<int>"
)
_SHARD_SCHEMA = "shard long, last_doc_id long, n_documents long, n_tokens long, files array<string>, shard_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout of a shard. Stripes are the unit of read parallelism, and row groups the unit of data skipping."""

    stripe_bytes: int = 16 << 20
    rows_per_group: int = 1_000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return the ORC writer options."""
        return {
            "compression": self.compression,
            # This format version uses RLE v2, which adds bit packing and delta encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(min(self.rows_per_group, 10_000)),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_group),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write ``<path>/tokens`` plus one row per shard to ``<path>/shards``.

    The tokenizer file is read on the driver and broadcast to the executors. An empty text encodes to just ``end_id``.
    Existing output is never overwritten. The corpus rules of ``lakeweir.llm.corpus`` apply.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = broadcast_value(spark, Encoder(file.read()))

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id, shard_offset = None, 0
        for batch in slice_text_batches(batches, ENCODE_BYTES):
            first_id = batch["doc_id"][0] if first_id is None else first_id
            ids, bounds = encoder.value.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": pa.repeat(first_id, len(batch)),
                    "shard_offset": shard_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_lists(ids, bounds),
                }
            )
            shard_offset += len(ids)

    sorted_docs = (
        select_documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    with freeing_shuffles(spark):
        sorted_docs.mapInArrow(encode_shard, _TOKEN_SCHEMA).write.options(
            **layout.options()
        ).orc(f"{path}/tokens")
    agg_exprs = (
        "max(doc_id) AS last_doc_id",
        "count(*) AS n_documents",
        "sum(n_tokens) AS n_tokens",
    )
    files = F.collect_set("_metadata.file_name").alias("files")
    shards = (
        _read_orc(spark, _TOKEN_SCHEMA, f"{path}/tokens")
        .groupBy("shard")
        .agg(*map(F.expr, agg_exprs), files)
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("shard_start", shard_start).write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)``, where ``start`` is the total token count of all preceding documents.

    Spark splits large shards across tasks at stripe boundaries. Filters on ``doc_id`` are pushed down to the ORC
    reader, which uses the row index to skip row groups, and ``ids`` is decoded only if it is used.
    """
    return _with_global_offsets(
        _read_orc(spark, _TOKEN_SCHEMA, f"{path}/tokens"),
        _read_orc(spark, _SHARD_SCHEMA, f"{path}/shards"),
    )


def fetch_documents(
    spark: SparkSession, path: str, doc_ids: Collection[int]
) -> DataFrame:
    """Return the ``read_tokens`` rows for ``doc_ids``, opening only the shards whose id range contains one of them."""
    requested_ids = F.lit(list(doc_ids)).cast("array<long>")
    shards = _read_orc(spark, _SHARD_SCHEMA, f"{path}/shards")
    shards = shards.where(
        F.exists(
            requested_ids,
            lambda doc_id: doc_id.between(F.col("shard"), F.col("last_doc_id")),
        )
    )
    files = [
        f"{path}/tokens/{name}"
        for [name] in shards.select(F.explode("files")).collect()
    ]
    return _with_global_offsets(
        _read_orc(spark, _TOKEN_SCHEMA, *files).where(F.col("doc_id").isin(*doc_ids)),
        shards,
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers, for comparing datasets."""

    def compute_checksums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
            bounds = lengths_to_bounds(batch["ids"].value_lengths().to_numpy()).tolist()
            checksums = pa.array(
                [zlib.crc32(ids[start:stop]) for start, stop in pairwise(bounds)],
                pa.int64(),
            )
            yield batch.drop_columns("ids").append_column("ids_crc32", checksums)

    return tokens.mapInArrow(
        compute_checksums, f"{tokens.drop('ids').schema.toDDL()}, ids_crc32 long"
    )


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    joined = lookup_join(tokens, shards.select("shard", "shard_start"), ["shard"])
    return joined.selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
    )


def _read_orc(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    return spark.read.schema(schema).orc([escape_glob(path) for path in paths])
