"""Run streaming queries from their checkpoints, with at most one active run per checkpoint."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lakeweir.sources.files import SharedPath
from lakeweir.sources.scratch import temporary_results

LEASE_SECONDS = 120
_RENEWALS_PER_LEASE = 4

# Takes a micro-batch and a batch name that is stable across replays.
BatchHandler = Callable[[DataFrame, str], None]


class CheckpointBusyError(RuntimeError):
    """Raised when another run is using the checkpoint."""


def run_batches(
    stream_df: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    interval: str | None = None,
    name: str | None = None,
    on_success: Callable[[], None] | None = None,
) -> None:
    """Pass each micro-batch to ``handler``, which must be idempotent because a restart may replay the last batch."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_results():
            handler(batch_df, f"{query_id}/{batch_id}")

    run_writer(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(handle_batch),
        checkpoint,
        interval,
        name,
        on_success,
    )


def run_writer(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
    name: str | None = None,
    on_success: Callable[[], None] | None = None,
) -> None:
    """Process all available data or, given a trigger ``interval`` such as ``5 minutes``, run until stopped.

    Unless the query fails, ``on_success`` is called after the last batch, while the checkpoint lease is still held.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with exclusive_run(spark, checkpoint):
        query = writer.start(queryName=name)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if on_success:
            on_success()


def has_started(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether a query has started any batch on this checkpoint."""
    return (SharedPath(spark, checkpoint) / "offsets").last_child("[0-9]*") is not None


@contextmanager
def exclusive_run(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Hold a lease on a checkpoint, or raise ``CheckpointBusyError`` if another run holds one.

    Each run writes its lease file before checking for others, so at least one of two concurrent runs
    detects the conflict. The lease is renewed while the run is active and expires if the run crashes.
    """
    lease_dir = SharedPath(spark, checkpoint) / "leases"
    lease_file = lease_dir / uuid.uuid4().hex
    app_id = spark.sparkContext.applicationId
    stop_event = Event()

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / _RENEWALS_PER_LEASE):
            lease_file.write_text(app_id)

    lease_file.write_text(app_id)
    renewal_thread = Thread(target=renew_lease, daemon=True)
    renewal_thread.start()
    try:
        lease_mtimes = lease_dir.modification_times()
        now = lease_mtimes.pop(lease_file.name)
        if any(now - mtime < LEASE_SECONDS for mtime in lease_mtimes.values()):
            raise CheckpointBusyError(
                f"Another run is using {checkpoint}, or crashed within {LEASE_SECONDS} seconds"
            )
        yield
    finally:
        stop_event.set()
        renewal_thread.join()
        lease_file.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Blocks lost with an executor are recomputed from the source."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
