"""Message logs of keyed binary records, backed by Kafka topics or a Parquet archive.

Both expose ``topic, partition_no, offset_no, produced_at, msg_key, msg_value``, so a job can run on either.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakeweir.sources.datasets import SCHEMAS, stream_files
from lakeweir.sources.files import SharedPath, escape_glob

RECORD_SCHEMA = SCHEMAS["change_records"]
RECORD_ID = ("topic", "partition_no", "offset_no")
# Sort columns for records with the same key; the highest value is the latest.
LOG_ORDER = ("offset_no", "partition_no")
DEFAULT_RECORD_BYTES = 100


class MessageLog(Protocol):
    """A message log that streaming jobs use as a source or sink."""

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], max_records: int | None = None
    ) -> DataFrame:
        """Stream records from the given topics, in micro-batches bounded by ``max_records``."""

    def subscribe_pattern(
        self, spark: SparkSession, pattern: str, max_records: int | None = None
    ) -> DataFrame:
        """Stream records from topics whose full name matches a regular expression."""

    def sized_for(self, spark: SparkSession, topics: Sequence[str]) -> MessageLog:
        """Return a log whose batch limit counts only these topics' records, calibrated on its current data."""

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each record to its topic and partition."""


@dataclass(frozen=True)
class FileLog:
    """A ``MessageLog`` backed by Parquet files.

    Micro-batches consist of whole files, so the record limit is converted to a byte limit using ``record_bytes``.
    If that is neither set nor estimated by ``sized_for``, it defaults to ``DEFAULT_RECORD_BYTES``.
    """

    path: str
    record_bytes: int | None = None

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], max_records: int | None = None
    ) -> DataFrame:
        """Stream records from the given topics."""
        return self._stream(spark, max_records).where(F.col("topic").isin(list(topics)))

    def subscribe_pattern(
        self, spark: SparkSession, pattern: str, max_records: int | None = None
    ) -> DataFrame:
        """Stream records from topics matching ``pattern``."""
        topic_filter = F.col("topic").rlike(rf"\A(?:{pattern})\z")
        return self._stream(spark, max_records).where(topic_filter)

    def sized_for(self, spark: SparkSession, topics: Sequence[str]) -> FileLog:
        """Estimate file bytes per record for these topics with one scan of the topic column.

        Uses the minimum across files, so no multi-file batch of the existing files exceeds the record limit.
        The scan is skipped for a single file, which is always one batch regardless of its size.
        """
        if self.record_bytes or not SharedPath(spark, self.path).exists():
            return self
        records_df = spark.read.schema(RECORD_SCHEMA).parquet(escape_glob(self.path))
        if len(records_df.inputFiles()) < 2:
            return self
        files_df = records_df.where(F.col("topic").isin(list(topics))).select(
            "_metadata.file_path", "_metadata.file_size"
        )
        [min_bytes] = (
            files_df.groupBy("file_path", "file_size")
            .count()
            .selectExpr("min(file_size DIV count)")
            .first()
        )
        return (
            self if min_bytes is None else replace(self, record_bytes=max(min_bytes, 1))
        )

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a writer partitioned by topic. The file sink's metadata log guarantees exactly-once output."""
        return (
            records_df.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the records written so far."""
        records_df = spark.read.schema(RECORD_SCHEMA).parquet(self.path)
        return records_df.select(*RECORD_ID, "produced_at", "msg_key", "msg_value")

    def _stream(self, spark: SparkSession, max_records: int | None) -> DataFrame:
        max_bytes = max_records and max_records * (
            self.record_bytes or DEFAULT_RECORD_BYTES
        )
        return stream_files(spark, self.path, RECORD_SCHEMA, max_bytes)


@dataclass(frozen=True)
class KafkaLog:
    """A ``MessageLog`` backed by a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    bootstrap_servers: str
    starting_offsets: str = "earliest"
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], max_records: int | None = None
    ) -> DataFrame:
        """Stream records from the given topics."""
        return self._stream(
            spark, {"subscribe": ",".join(topics), **self.reader_options(max_records)}
        )

    def subscribe_pattern(
        self, spark: SparkSession, pattern: str, max_records: int | None = None
    ) -> DataFrame:
        """Stream records from topics matching ``pattern``."""
        return self._stream(
            spark, {"subscribePattern": pattern, **self.reader_options(max_records)}
        )

    def sized_for(self, spark: SparkSession, topics: Sequence[str]) -> KafkaLog:
        """Return the log unchanged, since its batch limit already counts only the subscribed topics' offsets."""
        return self

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a Kafka writer with at-least-once delivery. The brokers assign new offsets."""
        return (
            to_kafka_columns(records_df)
            .writeStream.format("kafka")
            .options(**self._connection())
        )

    def reader_options(self, max_records: int | None) -> dict[str, str]:
        """Return the Kafka source options. Offsets deleted by retention are skipped."""
        options = {
            **self._connection(),
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
        }
        # A hot key skews one Kafka partition; this splits the read across several tasks.
        options["maxRecordsPerPartition"] = "50000"
        return (
            options
            if max_records is None
            else {**options, "maxOffsetsPerTrigger": str(max_records)}
        )

    def _connection(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.bootstrap_servers, **self.client_options}
        return {f"kafka.{name}": value for name, value in settings.items()}

    @staticmethod
    def _stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        return from_kafka_columns(
            spark.readStream.format("kafka").options(**options).load()
        )


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the record schema."""
    return kafka_df.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS offset_no",
        "timestamp AS produced_at",
        "key AS msg_key",
        "value AS msg_value",
    )


def to_kafka_columns(records_df: DataFrame) -> DataFrame:
    """Map record columns to the Kafka sink schema."""
    return records_df.selectExpr(
        "topic", "partition_no AS partition", "msg_key AS key", "msg_value AS value"
    )
