"""Build per-key row history (SCD Type 2) and detect breaks in each key's sequence of changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.cdc.envelope import DELETE_OP, ChangeFeed
from lakeweir.functions.columns import quoted
from lakeweir.operators.ordered import (
    block_id_from_number,
    with_previous,
    with_running_sum,
)
from lakeweir.sources.message_log import LOG_ORDER, RECORD_ID
from lakeweir.sources.scratch import materialize

_SNAPSHOT_OFFSET = -(2**63)


def build_row_history(
    snapshot: DataFrame, snapshot_time: datetime, changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Return every version of every row, numbered per key, with its validity interval.

    A version is valid from its commit time to that of the key's next change. A delete closes the previous version
    without creating a new one, so a key whose latest change is a delete has no current version.
    """
    snapshot_rows = snapshot.select(
        F.struct(*map(quoted, feed.row_schema.names)).cast(feed.row_type).alias("row"),
        F.lit("snapshot").alias("op"),
        F.lit(snapshot_time).alias("valid_from"),
        F.lit(_SNAPSHOT_OFFSET).alias("offset_no"),
    )
    change_rows = changes.selectExpr(
        "row", "op", "commit_time AS valid_from", *LOG_ORDER
    ).dropDuplicates(list(LOG_ORDER))
    events = materialize(
        snapshot_rows.unionByName(change_rows, allowMissingColumns=True)
    )

    keyed = events.withColumn("key", F.struct(*feed.key_fields))
    block_id = block_id_from_number("offset_no")
    is_version = F.col("op") != DELETE_OP
    versioned = with_running_sum(
        keyed,
        ["key"],
        LOG_ORDER,
        block_id,
        "version_no",
        is_version.cast("long"),
        ["valid_from"],
    )
    return versioned.where(is_version).selectExpr(
        *feed.key_fields,
        "version_no",
        "op",
        *[
            f"row.{quoted(name)}"
            for name in feed.row_schema.names
            if name not in feed.keys
        ],
        "valid_from",
        "next.valid_from AS valid_to",
        "next IS NULL AS is_current",
    )


def find_chain_breaks(
    changes: DataFrame, feed: ChangeFeed, version_column: str
) -> DataFrame:
    """Return the changes that are inconsistent with the previous change for their ``key``, with the ``reason``.

    ``version_column`` must change on every update. If its value in the before image differs from the previous
    change's value, an update between the two was lost. The feed must be created by ``with_images``.
    """
    quoted_version = quoted(version_column)
    events = changes.selectExpr(
        *RECORD_ID,
        f"struct({', '.join(feed.key_fields)}) AS key",
        "op",
        "unhex(sha2(msg_value, 256)) AS digest",
        "before IS NOT NULL AS has_before",
        f"before.{quoted_version} AS expected_version",
        f"row.{quoted_version} AS version",
    ).distinct()
    reason = F.expr(
        f"""CASE WHEN previous IS NULL THEN NULL
                 WHEN digest = previous.digest THEN 'resent'
                 WHEN previous.op = '{DELETE_OP}' AND op <> 'c' THEN 'missing_insert'
                 WHEN previous.op <> '{DELETE_OP}' AND op = 'c' THEN 'missing_delete'
                 WHEN has_before AND NOT expected_version <=> previous.version THEN 'missing_update' END"""
    )
    lag_columns = ["offset_no", "op", "digest", "version"]
    breaks = with_previous(
        events,
        ["key"],
        LOG_ORDER,
        block_id_from_number("offset_no"),
        lag_columns,
        where=F.isnotnull(reason),
    )
    previous_offset = F.col("previous.offset_no").alias("previous_offset")
    return breaks.select(
        *RECORD_ID, "key", "op", previous_offset, reason.alias("reason")
    )
