"""Record streaming query lifecycle events in a table, to monitor throughput and termination status."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import UTC, datetime
from threading import Condition, Event, Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import listener

from lakeweir.sources.scratch import create_literal_df

log = logging.getLogger(__name__)

FLUSH_SECONDS = 60
# Spark delivers the termination event shortly after ``awaitTermination`` returns.
_LAST_EVENT_WAIT_SECONDS = 60
_EVENT_SCHEMA = """
    query_name string, run_id string, event_kind string, recorded_at timestamp, batch_id bigint, input_rows bigint,
    batch_seconds double, rows_per_second double, error_text string"""


@dataclass(frozen=True)
class _StreamEvent:
    query_name: str
    run_id: str
    event_kind: str
    recorded_at: datetime
    batch_id: int | None = None
    input_rows: int = 0
    batch_seconds: float | None = None
    rows_per_second: float | None = None
    error_text: str | None = None


class _StreamEventRecorder(listener.StreamingQueryListener):
    """Buffers events for queries with a given name. It runs no jobs, so it never blocks Spark's listener bus."""

    def __init__(self, query_name: str) -> None:
        self._query_name = query_name
        self._events: list[_StreamEvent] = []
        self._active_runs: set[str] = set()
        self._changed = Condition()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if event.name == self._query_name:
            self._record(str(event.runId), "started")

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        rate = progress.processedRowsPerSecond
        self._record(
            str(progress.runId),
            "progress",
            batch_id=progress.batchId,
            input_rows=progress.numInputRows,
            batch_seconds=progress.batchDuration / 1000,
            rows_per_second=rate if math.isfinite(rate) else 0.0,
        )

    def onQueryIdle(self, event: listener.QueryIdleEvent) -> None:
        self._record(str(event.runId), "idle")

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        self._record(str(event.runId), "terminated", error_text=event.exception)

    def take_events(self) -> list[_StreamEvent]:
        with self._changed:
            events, self._events = self._events, []
        return events

    def wait_until_ended(self) -> None:
        with self._changed:
            if not self._changed.wait_for(
                lambda: not self._active_runs, _LAST_EVENT_WAIT_SECONDS
            ):
                log.warning(
                    "The events of %s lack its end, which Spark didn't report in time",
                    self._query_name,
                )

    def _record(self, run_id: str, kind: str, **details: object) -> None:
        with self._changed:
            if kind == "started":
                self._active_runs.add(run_id)
            if run_id in self._active_runs:
                self._events.append(
                    _StreamEvent(
                        self._query_name, run_id, kind, datetime.now(UTC), **details
                    )
                )
            if kind == "terminated":
                self._active_runs.discard(run_id)
                self._changed.notify_all()


@contextmanager
def record_events(
    spark: SparkSession, query_name: str, location: str
) -> Iterator[None]:
    """Append the start, progress, idle and termination events of queries named ``query_name`` to ``location``.

    Events are flushed every ``FLUSH_SECONDS`` and on exit, even if the block raises.
    """
    recorder = _StreamEventRecorder(query_name)
    stop_event = Event()

    def flush() -> None:
        if events := recorder.take_events():
            create_literal_df(spark, map(astuple, events), _EVENT_SCHEMA).write.mode(
                "append"
            ).parquet(location)

    def flush_periodically() -> None:
        while not stop_event.wait(FLUSH_SECONDS):
            flush()

    flush_thread = Thread(target=flush_periodically, daemon=True)
    spark.streams.addListener(recorder)
    flush_thread.start()
    try:
        yield
    finally:
        recorder.wait_until_ended()
        spark.streams.removeListener(recorder)
        stop_event.set()
        flush_thread.join()
        flush()


def read_events(spark: SparkSession, location: str) -> DataFrame:
    """Return the recorded events, one row per event."""
    return spark.read.schema(_EVENT_SCHEMA).parquet(location)


def summarize_events(events_df: DataFrame) -> DataFrame:
    """Return the event count, input rows, overall throughput and latest error per query and event kind."""
    return events_df.groupBy("event_kind", "query_name").agg(
        F.expr("count(*) AS event_count"),
        F.expr("sum(input_rows) AS input_rows"),
        F.expr(
            "coalesce(try_divide(sum(input_rows), sum(batch_seconds)), max(rows_per_second)) AS rows_per_second"
        ),
        F.expr("max_by(error_text, recorded_at) AS error_text"),
    )
