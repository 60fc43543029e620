"""CDC job that consumes a multi-table stream of change messages and merges each into its bronze table."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from lakeweir.cdc.apply import (
    REJECT_TABLE,
    merge_changes,
    quarantine,
    validate_envelopes,
    settle_rejects,
)
from lakeweir.cdc.envelope import ChangeFeed, MessageFormat, only_changes
from lakeweir.ingest.bronze import (
    AUDIT,
    AuditColumns,
    get_key_columns,
    get_source_schema,
    write_snapshot,
)
from lakeweir.ingest.source_table import SourceTable
from lakeweir.operators.projection import repartition_small_scan, union_all
from lakeweir.session import run_concurrently
from lakeweir.sources.lake import Lake
from lakeweir.sources.message_log import MessageLog
from lakeweir.sources.scratch import create_literal_df
from lakeweir.sources.table import Table
from lakeweir.streaming.runner import cached, has_started, run_batches

log = logging.getLogger(__name__)

DEFAULT_BATCH_LIMIT = 100_000

_CONVERSION_FAILURE_SCHEMA = (
    "batch_name string, topic string, column_name string, unconverted_values bigint"
)


@dataclass(frozen=True)
class TableLayout:
    """Source schema and key columns of a table that starts empty and is populated by its topic's snapshot reads."""

    row_schema: StructType
    keys: tuple[str, ...]


@dataclass(frozen=True)
class ChangeSettings:
    """Configuration for the CDC job.

    ``layouts`` defines, by source table name, the tables to create if they don't exist. ``interval`` keeps
    the job running instead of stopping once it has caught up. ``strict`` makes it fail on a message that
    it would otherwise quarantine in ``reject_table``, or on a value that it would otherwise store as null and count
    in ``loss_table``. Concurrent jobs must use separate reject tables.
    """

    tables: Sequence[SourceTable]
    topic_prefix: str
    checkpoint: str
    batch_limit: int = DEFAULT_BATCH_LIMIT
    source_zone: str = "UTC"
    audit: AuditColumns = AUDIT
    layouts: Mapping[str, TableLayout] = field(default_factory=dict)
    interval: str | None = None
    strict: bool = False
    reject_table: str = REJECT_TABLE
    stream_name: str | None = None

    def __post_init__(self) -> None:
        if not (self.tables and self.topic_prefix and self.checkpoint):
            raise ValueError(
                "The change job needs tables, a topic prefix and a checkpoint location"
            )
        if self.batch_limit < 1:
            raise ValueError(
                f"The batch limit must be positive, not {self.batch_limit}"
            )
        # Fail fast: an invalid time zone would otherwise surface only at the first message with a timestamp.
        if not re.fullmatch(r"[-+]\d\d:\d\d", self.source_zone):
            ZoneInfo(self.source_zone)

    @property
    def loss_table(self) -> str:
        """Name of the table that counts type conversion failures per batch and column."""
        return f"{self.reject_table}_unconverted"


class ChangeJob:
    """Keeps bronze tables in sync with their CDC topics.

    Every merge includes the changes' log positions, so the result doesn't depend on batch boundaries,
    batch order, or whether a batch is replayed after a restart.

    A larger backlog means more batches, and each may touch keys across a whole table. A job without a trigger
    interval therefore commits every batch with a deferred merge and compacts each table once, at the end.
    """

    def __init__(
        self, lake: Lake, message_format: MessageFormat, settings: ChangeSettings
    ) -> None:
        self.lake = lake
        self.message_format = message_format
        self.settings = settings
        self._defer = not settings.interval
        sources = {
            table.topic(settings.topic_prefix): table for table in settings.tables
        }
        declared_keys = message_format.key_columns(list(sources))
        self._tables = {
            topic: self._bronze_table(table) for topic, table in sources.items()
        }
        self._feeds = {
            topic: self._feed(topic, declared_keys.get(topic, ())) for topic in sources
        }

    def run(self, message_log: MessageLog) -> None:
        """Consume the log from the checkpoint, or from its earliest record on the first run."""
        spark = self.lake.spark
        settings = self.settings
        topics = list(self._feeds)
        # Size estimation opens every file, which a restart must avoid, and can't cover a long-running job's later files.
        if not settings.interval and not has_started(spark, settings.checkpoint):
            message_log = message_log.sized_for(spark, topics)
        stream_df = message_log.subscribe(spark, topics, settings.batch_limit)
        run_batches(
            stream_df,
            settings.checkpoint,
            self.apply_batch,
            settings.interval,
            settings.stream_name,
            self._settle,
        )

    def apply_batch(self, records_df: DataFrame, batch_name: str) -> None:
        """Quarantine a batch's invalid records and merge its changes, with one commit per affected table.

        The whole batch is validated first, so in strict mode an invalid batch writes nothing.
        """
        with cached(
            repartition_small_scan(records_df)
        ) as repartitioned_df, ExitStack() as caches:
            decoded_dfs = self.message_format.decode(
                repartitioned_df, list(self._feeds.values())
            )
            envelopes = {
                topic: caches.enter_context(cached(_prune_for_merge(df)))
                for topic, df in zip(self._feeds, decoded_dfs)
            }
            outcomes = _count_outcomes(envelopes.values())
            dfs_with_rejects = [
                envelopes[topic] for topic, kind, _, _ in outcomes if kind == "rejected"
            ]
            failure_counts = [
                (topic, column, count)
                for topic, kind, column, count in outcomes
                if kind == "unconverted"
            ]
            if self.settings.strict:
                validate_envelopes(dfs_with_rejects, failure_counts)
            writes = [
                partial(self._merge, envelopes, topic)
                for topic, kind, _, _ in outcomes
                if kind == "applied"
            ]
            if dfs_with_rejects:
                reject_table = self.lake.table(self.settings.reject_table)
                writes.append(
                    partial(
                        quarantine, dfs_with_rejects, reject_table, defer=self._defer
                    )
                )
            if failure_counts:
                writes.append(partial(self._record_losses, failure_counts, batch_name))
            run_concurrently(self.lake.spark, lambda write: write(), writes)
        for topic, kind, column, count in outcomes:
            log.info(
                "Batch %s of %s: %d %s %s",
                batch_name,
                topic,
                count,
                column or "records",
                kind,
            )

    def _merge(self, envelopes: Mapping[str, DataFrame], topic: str) -> None:
        changes_df = only_changes(envelopes[topic])
        merge_changes(
            self._tables[topic],
            changes_df,
            self._feeds[topic],
            self.settings.audit,
            self._defer,
        )

    def _record_losses(
        self, failure_counts: Sequence[tuple[str, str, int]], batch_name: str
    ) -> None:
        df = create_literal_df(
            self.lake.spark,
            [(batch_name, *row) for row in failure_counts],
            _CONVERSION_FAILURE_SCHEMA,
        )
        self.lake.table(self.settings.loss_table).merge(
            df, ["batch_name", "topic", "column_name"], defer=self._defer
        )

    def _settle(self) -> None:
        compactions = [
            table.settle
            for table in (
                *self._tables.values(),
                self.lake.table(self.settings.loss_table),
            )
        ]
        compactions.append(
            partial(settle_rejects, self.lake.table(self.settings.reject_table))
        )
        run_concurrently(self.lake.spark, lambda compact: compact(), compactions)

    def _bronze_table(self, source: SourceTable) -> Table:
        table = self.lake.table(source.bronze_name)
        if not table.exists():
            if source.name not in self.settings.layouts:
                raise LookupError(
                    f"{source.name} has no bronze table yet: load a snapshot, or give its layout"
                )
            layout = self.settings.layouts[source.name]
            empty_df = create_literal_df(self.lake.spark, [], layout.row_schema)
            write_snapshot(
                table, empty_df, layout.keys, datetime.now(UTC), self.settings.audit
            )
        return table

    def _feed(self, topic: str, declared_keys: tuple[str, ...]) -> ChangeFeed:
        """Build a topic's change feed, using the key schema's columns in snapshot order so that row keys match."""
        table = self._tables[topic]
        snapshot_keys = get_key_columns(table)
        if declared_keys and snapshot_keys and set(declared_keys) != set(snapshot_keys):
            raise ValueError(
                f"{topic} is keyed by {declared_keys}, but its snapshot by {snapshot_keys}"
            )
        source_schema = get_source_schema(table, self.settings.audit)
        return ChangeFeed(
            topic,
            snapshot_keys or declared_keys,
            source_schema,
            self.settings.source_zone,
        )


def _count_outcomes(envelopes: Iterable[DataFrame]) -> list[Row]:
    """Count each topic's ``applied`` and ``rejected`` records, and its ``unconverted`` values per column."""
    status_df = union_all(
        df.selectExpr("topic", "reject_reason IS NULL AS sound", "unconverted")
        for df in envelopes
    )
    exploded_df = status_df.selectExpr(
        "*",
        "explode(IF(sound, concat(unconverted, array(NULL)), array(NULL))) AS column",
    )
    kind_expr = "CASE WHEN column IS NOT NULL THEN 'unconverted' WHEN sound THEN 'applied' ELSE 'rejected' END AS kind"
    return (
        exploded_df.selectExpr("topic", kind_expr, "column")
        .groupBy("topic", "kind", "column")
        .count()
        .collect()
    )


def _prune_for_merge(envelopes_df: DataFrame) -> DataFrame:
    """Null out the raw key and value of valid records to keep the cached batch small; only rejects need them."""
    return envelopes_df.selectExpr(
        "* EXCEPT (msg_key, msg_value)",
        "IF(reject_reason IS NULL, NULL, msg_key) AS msg_key",
        "IF(reject_reason IS NULL, NULL, msg_value) AS msg_value",
    )
