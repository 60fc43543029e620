"""Test the CDC plans against a record-by-record replay of the same change log."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise, zip_longest

import pytest

from lakeweir.plans.cdc import bronze, changes, log
from tests.support import change_model as model
from tests.support.change_model import (
    COLUMNS,
    COMPOSITE,
    KEYS,
    SINGLE,
    SNAPSHOTS,
    UPPER,
)
from tests.support.frames import BASE_TIMESTAMP, assert_rows, collect_as_dicts, load


@pytest.mark.parametrize(
    ("plan", "topic"),
    [
        (bronze.cdc_apply_batch, SINGLE),
        (bronze.snapshot_then_cdc, COMPOSITE),
        (bronze.cdc_json_stream_to_bronze, UPPER),
    ],
)
def test_bronze_table_matches_log_replay(spark, data_dir, plan, topic):
    assert_rows(plan(spark, data_dir), model.build_expected_table(data_dir, topic))


def test_stream_syncs_both_target_tables(spark, data_dir):
    targets = {SINGLE: "tb_lower", COMPOSITE: "tb_composite_key"}
    expected = [
        row | {"target": name}
        for topic, name in targets.items()
        for row in model.build_expected_table(data_dir, topic)
    ]
    assert_rows(bronze.cdc_stream_to_bronze(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("plan", "topics"),
    [
        (changes.decode_avro_changes, (SINGLE, COMPOSITE)),
        (changes.decode_json_changes, (UPPER,)),
    ],
)
def test_decoded_log_contains_each_change_once(spark, data_dir, plan, topics):
    assert_rows(
        plan(spark, data_dir),
        [change.flat() for change in model.changes(data_dir, *topics)],
    )


def test_rejects_invalid_non_tombstone_records(spark, data_dir):
    expected = [
        message.flat()
        for topic in SNAPSHOTS
        for message in model.messages(data_dir, topic)
        if message.reason
    ]
    assert_rows(changes.cdc_rejected_records(spark, data_dir), expected)


def test_point_in_time_state_ignores_later_commits(spark, data_dir):
    earlier_changes = [
        c
        for c in model.changes(data_dir, SINGLE)
        if c.commit_time and c.commit_time < BASE_TIMESTAMP
    ]
    assert_rows(
        changes.cdc_state_as_of(spark, data_dir),
        model.replay_changes(load(data_dir, "src_single"), earlier_changes, ["id"]),
    )


def test_row_history_builds_scd2_versions_from_snapshot_and_changes(spark, data_dir):
    events_by_id = defaultdict(list)
    for row in load(data_dir, "src_single"):
        events_by_id[row["id"]].append(
            row | {"op": "snapshot", "valid_from": model.LOADED_AT}
        )
    for change in model.changes(data_dir, SINGLE):
        events_by_id[change.row["id"]].append(
            change.row | {"op": change.op, "valid_from": change.commit_time}
        )
    expected = []
    for events in events_by_id.values():
        versions = [
            (event, next_event)
            for event, next_event in zip_longest(events, events[1:])
            if event["op"] != "d"
        ]
        expected += [
            event
            | {
                "version_no": version_no,
                "valid_to": next_event and next_event["valid_from"],
                "is_current": not next_event,
            }
            for version_no, (event, next_event) in enumerate(versions, 1)
        ]
    assert_rows(changes.cdc_row_history(spark, data_dir), expected)


def test_merge_effect_counts_match_log_replay(spark, data_dir):
    expected = []
    for topic, snapshot_name in SNAPSHOTS.items():
        snapshot_keys = {
            tuple(row[column] for column in KEYS[topic])
            for row in load(data_dir, snapshot_name)
        }
        changes_by_key = model.group_by_key(model.changes(data_dir, topic))
        change_count = sum(map(len, changes_by_key.values()))
        outcomes = Counter(
            (key_changes[-1].op == "d", key in snapshot_keys)
            for key, key_changes in changes_by_key.items()
        )
        action_counts = (
            outcomes[False, False],
            outcomes[False, True],
            outcomes[True, True],
            outcomes[True, False],
        )
        final_row_count = len(model.build_expected_table(data_dir, topic))
        expected.append(
            (
                topic,
                len(snapshot_keys),
                change_count,
                change_count - len(changes_by_key),
                *action_counts,
                len(snapshot_keys - set(changes_by_key)),
                final_row_count,
            )
        )
    assert_rows(changes.cdc_merge_effects(spark, data_dir), expected)


def test_changed_columns_compare_before_and_after_images(spark, data_dir):
    expected = []
    for topic in SNAPSHOTS:
        updates = [
            change
            for change in model.changes(data_dir, topic)
            if change.op == "u" and change.before
        ]
        for column in COLUMNS if updates else ():
            diffs = [
                (u.before[column], u.after[column])
                for u in updates
                if u.before[column] != u.after[column]
            ]
            to_null_count = sum(new is None for _, new in diffs)
            from_null_count = sum(old is None for old, _ in diffs)
            expected.append(
                (
                    topic,
                    column,
                    len(updates),
                    len(diffs),
                    to_null_count,
                    from_null_count,
                )
            )
    assert_rows(changes.cdc_changed_columns(spark, data_dir), expected)


def test_chain_breaks_report_first_matching_reason(spark, data_dir):
    expected = []
    for key_changes in [
        key_changes
        for topic in SNAPSHOTS
        for key_changes in model.group_by_key(model.changes(data_dir, topic)).values()
    ]:
        for previous, change in pairwise(key_changes):
            reasons = {
                "resent": change.record["msg_value"] == previous.record["msg_value"],
                "missing_insert": previous.op == "d" and change.op != "c",
                "missing_delete": previous.op != "d" and change.op == "c",
                "missing_update": change.before
                and change.before["update_timestamp"]
                != previous.row["update_timestamp"],
            }
            if reason := next(
                (name for name, applies in reasons.items() if applies), None
            ):
                expected.append(
                    change.flat()
                    | {
                        "reason": reason,
                        "previous_offset": previous.record["offset_no"],
                    }
                )
    assert_rows(changes.cdc_chain_breaks(spark, data_dir), expected)


def test_schema_drift_counts_dropped_values(spark, data_dir):
    changes_by_schema = defaultdict(list)
    for change in model.changes(data_dir, *SNAPSHOTS):
        if change.op != "d":
            changes_by_schema[change.record["topic"], change.schema_id].append(change)
    expected = []
    for schema_key, group in changes_by_schema.items():
        first_seen_at = min(change.record["produced_at"] for change in group)
        for column in set(COLUMNS) ^ set(group[0].sent_after):
            dropped_count = sum(
                change.sent_after.get(column) is not None for change in group
            )
            drift_type = "not_in_source" if column in COLUMNS else "not_in_target"
            expected.append(
                (
                    *schema_key,
                    column,
                    drift_type,
                    len(group),
                    dropped_count,
                    first_seen_at,
                )
            )
    assert_rows(changes.cdc_schema_drift(spark, data_dir), expected)


def test_lag_quantiles_are_within_rank_error(spark, data_dir):
    lags = defaultdict(list)
    for change in model.changes(data_dir, *SNAPSHOTS):
        lag = (change.record["produced_at"] - change.commit_time) // timedelta(
            milliseconds=1
        )
        lags[change.record["topic"], change.commit_time.date()].append(lag)
    rows = collect_as_dicts(changes.cdc_lag_quantiles(spark, data_dir))
    assert sorted((row["topic"], row["commit_day"]) for row in rows) == sorted(lags)
    for row in rows:
        group = lags[row["topic"], row["commit_day"]]
        assert (row["changes"], row["max_ms"]) == (len(group), max(group))
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            assert row[column] in group
            assert (
                sum(lag < row[column] for lag in group)
                <= (quantile + 0.002) * len(group) + 1
            )
            assert (
                sum(lag <= row[column] for lag in group)
                >= (quantile - 0.002) * len(group) - 1
            )


def test_stream_progress_counts_all_input_records(spark, data_dir):
    events = {
        row["event_kind"]: row
        for row in collect_as_dicts(log.cdc_stream_progress(spark, data_dir))
    }
    assert set(events) == {"started", "progress", "terminated"}
    assert events["progress"]["input_rows"] == len(load(data_dir, "change_records"))
    assert events["progress"]["rows_per_second"] > 0
    for event_kind in ("started", "terminated"):
        assert tuple(events[event_kind].values()) == (
            event_kind,
            "cdc_progress",
            1,
            0,
            None,
            None,
        )
