"""Test that plans with approximate results stay within their documented error bounds."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from lakeweir.cdc.topics import find_hot_keys
from lakeweir.ingest.splits import compute_split_points
from lakeweir.plans.cdc.log import topic_hot_keys
from lakeweir.plans.ingest.snapshots import split_ranges_balanced
from lakeweir.plans.telemetry.clusters import (
    DURATION_TRAINING_CUTOFF,
    run_duration_model,
)
from lakeweir.plans.telemetry.monitoring import series_cardinality
from lakeweir.telemetry import health
from lakeweir.telemetry.runs import predict_durations
from tests.support.frames import at, create_dataset_df, collect_as_dicts, load


def assert_balanced(split_points, values):
    assert (
        len(split_points) == 19
        and split_points == sorted(split_points)
        and set(split_points) <= set(values)
    )
    for index, split_point in enumerate(split_points, 1):
        assert (
            sum(value < split_point for value in values)
            <= (index / 20 + 0.005) * len(values) + 1
        )
        assert (
            sum(value <= split_point for value in values)
            >= (index / 20 - 0.005) * len(values) - 1
        )


def test_source_table_split_ranges_are_balanced(spark, data_dir):
    rows = collect_as_dicts(split_ranges_balanced(spark, data_dir).orderBy("cut_no"))
    for table_name in ("src_single", "src_composite", "src_keyless"):
        ids = [row["id"] for row in load(data_dir, table_name) if row["id"] is not None]
        table_splits = [row for row in rows if row["table_name"] == table_name]
        assert {row["id_rows"] for row in table_splits} == {len(ids)}
        assert_balanced([row["cut_id"] for row in table_splits], ids)


def test_split_points_are_exact_ids_beyond_double_precision(spark):
    ids = range(2**62 + 1, 2**62 + 200_001, 2)
    split_points_df = compute_split_points(
        spark.range(ids.start, ids.stop, ids.step), "id"
    ).orderBy("cut_no")
    assert_balanced([row.cut_value for row in split_points_df.collect()], ids)


def test_all_null_column_has_no_split_points(spark):
    assert compute_split_points(
        spark.range(3).selectExpr("bigint(NULL) AS id"), "id"
    ).isEmpty()


def assert_hot_keys(report_df, exact_counts):
    topic_totals = Counter()
    for (topic, _), count in exact_counts.items():
        topic_totals[topic] += count
    hot_keys = {
        (row["topic"], bytes.fromhex(row["key_hex"])): row
        for row in collect_as_dicts(report_df)
    }
    assert hot_keys and hot_keys.keys() >= {
        key for key, count in exact_counts.items() if count * 50 >= topic_totals[key[0]]
    }
    for (topic, key), row in hot_keys.items():
        assert (row["key_hex"], row["keyed_rows"]) == (key.hex(), topic_totals[topic])
        assert row["estimated_rows"] * 50 >= topic_totals[topic]
        assert (
            0
            <= row["estimated_rows"] - exact_counts[topic, key]
            <= topic_totals[topic] * 0.02 / 50
        )


def test_finds_hot_keys_in_sample_log(spark, data_dir):
    topic_keys = [
        (row["topic"], row["msg_key"])
        for row in load(data_dir, "change_records")
        if row["msg_key"] is not None
    ]
    assert_hot_keys(topic_hot_keys(spark, data_dir), Counter(topic_keys))


def test_finds_hot_key_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 50 = 0 THEN '' WHEN id % 100 = 1 THEN 'warm' WHEN id % 5 = 2 THEN 'hot' ELSE string(id) END"
    records_df = spark.range(200_000, numPartitions=5).selectExpr(
        "'orders' AS topic", f"binary({key_expr}) AS msg_key"
    )
    assert_hot_keys(
        find_hot_keys(records_df, 0.02),
        Counter(tuple(row.values()) for row in collect_as_dicts(records_df)),
    )


def test_series_cardinality_estimates_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in load(data_dir, "bean_readings"):
        series = (row["instance_name"], row["bean"], row["attribute_name"])
        groups[row["job_name"], row["bean"].partition(":")[0]].append(series)
    rows = collect_as_dicts(series_cardinality(spark, data_dir))
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row["job_name"], row["bean_domain"]]
        assert row["readings"] == len(group)
        assert row["series_estimate"] == pytest.approx(len(set(group)), rel=0.05, abs=2)
        assert row["instances_estimate"] == pytest.approx(
            len({series[0] for series in group}), rel=0.05, abs=2
        )


def test_series_estimates_are_within_tolerance_at_high_cardinality(spark):
    readings_df = spark.range(600_000).selectExpr(
        "'job' AS job_name",
        "string(id % 1000) AS instance_name",
        "'plain' AS bean",
        "string(id div 2000) attribute_name",
    )
    [row] = health.estimate_series_cardinality(readings_df).collect()
    assert row.bean_domain == "plain"
    assert (row.series_estimate, row.instances_estimate) == pytest.approx(
        (300_000, 1000), rel=0.03
    )


def test_duration_model_halves_median_baseline_error_on_holdout_runs(spark, data_dir):
    runs = load(data_dir, "job_runs")
    successful_runs = [
        run
        for run in runs
        if run["run_state"] == "success" and run["started_at"] and run["ended_at"]
    ]
    durations = {
        run["run_id"]: (run["ended_at"] - run["started_at"]).total_seconds()
        for run in successful_runs
    }
    valid_durations = {
        run_id: seconds for run_id, seconds in durations.items() if seconds > 0
    }
    training_durations = [
        valid_durations[run["run_id"]]
        for run in successful_runs
        if run["run_id"] in valid_durations
        and run["ended_at"] < DURATION_TRAINING_CUTOFF
    ]

    rows = collect_as_dicts(run_duration_model(spark, data_dir))
    recent_run_ids = [
        run["run_id"]
        for run in runs
        if run["started_at"] and run["started_at"] >= DURATION_TRAINING_CUTOFF
    ]
    assert {row["run_id"]: row["actual_seconds"] for row in rows} == {
        run_id: valid_durations.get(run_id) for run_id in recent_run_ids
    }
    assert all(0 < row["predicted_seconds"] < math.inf for row in rows)
    holdout_rows = [row for row in rows if row["actual_seconds"]]
    model_error = statistics.mean(
        abs(math.log(row["predicted_seconds"] / row["actual_seconds"]))
        for row in holdout_rows
    )
    baseline_error = statistics.mean(
        abs(math.log(statistics.median(training_durations) / row["actual_seconds"]))
        for row in holdout_rows
    )
    assert model_error <= baseline_error / 2


def test_predicted_durations_scale_with_table_count_and_ignore_row_order(spark):
    def make_run(run_id, dag_id, table_count, start_seconds):
        ended_at = at(start_seconds + 10 * (1 + table_count))
        table_list = ",".join(["a.b"] * table_count) or None
        details = {
            "run_state": "success",
            "started_at": at(start_seconds),
            "ended_at": ended_at,
            "table_list": table_list,
        }
        return {"run_id": run_id, "dag_id": dag_id, **details}

    runs = [make_run(run_id, "load", 1 + run_id % 9, -1000) for run_id in range(400)]
    runs += [
        make_run(1000, "load", 30, 0),
        make_run(1001, "unseen", 4, 0),
        make_run(1002, "unseen", 0, 0),
    ]

    def predict():
        rows = predict_durations(
            create_dataset_df(spark, "job_runs", runs).repartition(5), at(0)
        ).collect()
        return {row.run_id: row.predicted_seconds for row in rows}

    predictions = predict()
    assert predictions == pytest.approx({1000: 310, 1001: 50, 1002: 53}, rel=0.05)
    random.Random(1).shuffle(runs)
    assert predict() == predictions


def test_predictions_are_null_without_training_data(spark):
    runs_df = create_dataset_df(
        spark, "job_runs", [{"run_id": 1, "dag_id": "load", "started_at": at(0)}]
    )
    assert [tuple(row) for row in predict_durations(runs_df, at(0)).collect()] == [
        (1, "load", None, None)
    ]
