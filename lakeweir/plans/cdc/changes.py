"""Plans that decode the CDC log, reconstruct table state and history, and audit change events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir.cdc import audit, history
from lakeweir.cdc.apply import REJECT_TABLE, apply_changes, flatten_changes, quarantine
from lakeweir.cdc.envelope import ChangeFeed, only_changes
from lakeweir.operators.projection import union_all
from lakeweir.plans import store, workspace
from lakeweir.sources.datasets import read_dataset
from lakeweir.sources.message_log import RECORD_ID

AVRO_TABLES = (store.SINGLE_KEY_LOAD, store.COMPOSITE_KEY_LOAD)
AS_OF = datetime(2026, 1, 1, tzinfo=UTC)
TRACKED_COLUMNS = ("varchar36", "integer1", "decimal1")
VERSION_COLUMN = "update_timestamp"


def decode_avro_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Avro topics into one flattened row per change event, using the source column types.

    Redelivered records are deduplicated. Tombstones and invalid messages are excluded.
    """
    return flatten_changes(
        union_all(_changes(spark, data_dir, [store.feed(load) for load in AVRO_TABLES]))
    )


def decode_json_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON topic into one flattened row per change event, using the source column types."""
    [envelopes_df] = store.JSON_FORMAT.decode(
        _read_change_records(spark, data_dir),
        [store.feed(store.UPPERCASE_LOAD, store.JSON_PREFIX)],
    )
    return flatten_changes(only_changes(envelopes_df)).drop("topic", "schema_id")


def cdc_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the Avro messages that cannot be merged and return them with their rejection reasons."""
    reject_table = workspace.new_lake(spark).table(REJECT_TABLE)
    quarantine(
        store.avro_format(spark, data_dir).decode(
            _read_change_records(spark, data_dir), _build_projected_feeds()
        ),
        reject_table,
    )
    return reject_table.read().select(*RECORD_ID, "reason", "schema_id", "msg_value")


def cdc_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the single-key source table as of the start of 2026 (UTC).

    Changes are filtered by source commit time, not by log arrival time.
    """
    feed = store.feed(store.SINGLE_KEY_LOAD)
    [changes_df] = _changes(spark, data_dir, [feed])
    committed_df = changes_df.where(F.col("commit_time") < AS_OF)
    return apply_changes(
        store.read_snapshot(spark, data_dir, store.SINGLE_KEY_LOAD), committed_df, feed
    )


def cdc_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every row version of the single-key table with its validity interval.

    This is a type 2 slowly changing dimension over the tracked columns.
    """
    feed = store.feed(store.SINGLE_KEY_LOAD).narrowed(*TRACKED_COLUMNS)
    [changes_df] = _changes(spark, data_dir, [feed])
    history_df = history.build_row_history(
        store.read_snapshot(spark, data_dir, store.SINGLE_KEY_LOAD),
        store.SNAPSHOT_TIME,
        changes_df,
        feed,
    )
    return workspace.stored(
        history_df, f"{store.SINGLE_KEY_LOAD.table.bronze_name}_history"
    )


def cdc_merge_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyed table's changes and snapshot rows by merge effect, for row count reconciliation."""
    feeds = _build_projected_feeds()
    return union_all(
        audit.count_merge_effects(
            store.read_snapshot(spark, data_dir, load), changes_df, feed
        )
        for load, feed, changes_df in zip(
            AVRO_TABLES, feeds, _changes(spark, data_dir, feeds), strict=True
        )
    )


def cdc_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are modified by updates, by comparing before and after images."""
    feeds = [store.feed(load).with_images() for load in AVRO_TABLES]
    return union_all(
        map(audit.changed_columns, _changes(spark, data_dir, feeds), feeds)
    )


def cdc_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes inconsistent with the previous change for their key, which suggests lost or resent messages."""
    feeds = [feed.with_images() for feed in _build_projected_feeds(VERSION_COLUMN)]
    output_columns = (*RECORD_ID, "key.id", "op", "previous_offset", "reason")
    return union_all(
        history.find_chain_breaks(changes_df, feed, VERSION_COLUMN).select(
            *output_columns
        )
        for feed, changes_df in zip(
            feeds, _changes(spark, data_dir, feeds), strict=True
        )
    )


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the messages and the bronze columns for each schema version.

    ``values_lost`` counts the values that merges dropped because the target column is missing.
    """
    drift_format = store.avro_format(
        spark, data_dir, compare_with=StructType.fromDDL(store.COLUMNS).names
    )
    return audit.summarize_schema_drift(
        _union_without_row_images(
            drift_format.decode(
                _read_change_records(spark, data_dir), _build_projected_feeds()
            )
        )
    )


def cdc_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median, tail and maximum replication lag per connector and day."""
    return audit.estimate_lag_quantiles(
        _union_without_row_images(_changes(spark, data_dir, _build_projected_feeds()))
    )


def _build_projected_feeds(*columns: str) -> list[ChangeFeed]:
    return [store.feed(load).narrowed(*columns) for load in AVRO_TABLES]


def _read_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "change_records")


def _changes(
    spark: SparkSession, data_dir: str, feeds: Sequence[ChangeFeed]
) -> list[DataFrame]:
    return list(
        map(
            only_changes,
            store.avro_format(spark, data_dir).decode(
                _read_change_records(spark, data_dir), feeds
            ),
        )
    )


def _union_without_row_images(envelope_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union change events across tables, dropping ``row`` because its schema differs per table."""
    return only_changes(union_all(df.drop("row") for df in envelope_dfs))
