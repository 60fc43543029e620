"""Apply decoded changes to a table and quarantine the messages that can't be applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.cdc.envelope import DELETE_OP, ChangeFeed
from lakeweir.functions.keys import row_key
from lakeweir.ingest.bronze import AUDIT, AuditColumns
from lakeweir.operators.joins import broadcast_if_small
from lakeweir.operators.merge import get_latest_per_key
from lakeweir.operators.projection import union_all
from lakeweir.sources.message_log import LOG_ORDER, RECORD_ID
from lakeweir.sources.scratch import save
from lakeweir.sources.table import DELETED, POSITION, Table, partition_by_day

REJECT_TABLE = "cdc.rejected_records"


class RejectedRecordError(ValueError):
    """Raised in strict mode when a message can't be applied."""


def flatten_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate the log and flatten each record to its id, ``schema_id``, ``op``, ``event_time`` and row columns."""
    metadata_columns = ("schema_id", "op", "event_time")
    deduplicated = changes.select(*RECORD_ID, *metadata_columns, "row").dropDuplicates(
        list(RECORD_ID)
    )
    return deduplicated.select(*RECORD_ID, *metadata_columns, "row.*")


def deduplicate_changes(
    changes: DataFrame, feed: ChangeFeed, audit: AuditColumns = AUDIT
) -> DataFrame:
    """Return the latest change per key, in the schema that ``Table.merge`` expects for a bronze table.

    Deletes are ordered like any other change: a delete followed by an insert keeps the row, and the reverse removes it.
    """
    keyed = changes.select(
        F.struct(*feed.key_fields).alias("key"), "row", "op", "event_time", *LOG_ORDER
    )
    return get_latest_per_key(keyed, ["key"], LOG_ORDER).select(
        "row.*",
        F.col("event_time").alias(audit.applied_at),
        row_key(*feed.key_fields).alias(audit.row_key),
        (F.col("op") == DELETE_OP).alias(DELETED),
        F.struct(*LOG_ORDER).alias(POSITION),
    )


def merge_changes(
    table: Table,
    changes: DataFrame,
    feed: ChangeFeed,
    audit: AuditColumns = AUDIT,
    defer: bool = False,
) -> None:
    """Write the upserts and deletes in ``changes`` to a bronze table as one commit; see ``Table.merge``."""
    table.merge(deduplicate_changes(changes, feed, audit), feed.keys, defer=defer)


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Return the source ``snapshot`` with ``changes`` applied, without writing to a table."""
    net_changes = save(
        deduplicate_changes(changes, feed).drop(
            AUDIT.applied_at, AUDIT.row_key, POSITION
        )
    )
    upserts = net_changes.rows.where(f"NOT {DELETED}").drop(DELETED)
    return upserts.unionByName(
        snapshot.join(broadcast_if_small(net_changes), list(feed.keys), "left_anti")
    )


def quarantine(
    envelopes: Sequence[DataFrame],
    reject_table: Table,
    strict: bool = False,
    defer: bool = False,
) -> None:
    """Deduplicate rejected records and store them with their raw bytes, so they can be repaired and replayed.

    With ``strict``, a rejected record raises ``RejectedRecordError`` instead. After a series of calls with
    ``defer``, call ``settle_rejects``.
    """
    if strict:
        validate_envelopes(envelopes)
    rejected = _get_rejected_records(envelopes).dropDuplicates(list(RECORD_ID))
    reject_table.merge(
        rejected, [*RECORD_ID, "produced_at"], partition_by_day("produced_at"), defer
    )


def settle_rejects(reject_table: Table) -> None:
    """Merge the records deferred by ``quarantine`` into the reject table's daily partitions."""
    reject_table.settle(partition_by_day("produced_at"))


def validate_envelopes(
    envelopes: Sequence[DataFrame], losses: Sequence[tuple[str, str, int]] = ()
) -> None:
    """Raise ``RejectedRecordError`` for any rejected record, or any ``(topic, column, count)`` of lost values."""
    if envelopes and (
        rejected := _get_rejected_records(envelopes)
        .select(*RECORD_ID, "reason")
        .first()
    ):
        raise RejectedRecordError(
            f"{rejected.reason} in {rejected.topic}, partition {rejected.partition_no}, offset {rejected.offset_no}"
        )
    if losses:
        details = ", ".join(
            f"{count} for {column} in {topic}"
            for topic, column, count in sorted(losses)
        )
        raise RejectedRecordError(f"Values don't fit their columns: {details}")


def _get_rejected_records(envelopes: Sequence[DataFrame]) -> DataFrame:
    columns = (
        *RECORD_ID,
        "produced_at",
        "reject_reason AS reason",
        "schema_id",
        "msg_key",
        "msg_value",
    )
    return union_all(
        df.where("reject_reason IS NOT NULL").selectExpr(*columns) for df in envelopes
    )
