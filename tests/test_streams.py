"""Tests that streaming plans match single-batch results with out-of-order rows and replayed micro-batches."""

import os
import random
from threading import Thread

import pytest
from pyspark.errors import StreamingQueryException

from lakeweir.catalog.assets import AssetCatalog
from lakeweir.plans import workspace
from lakeweir.plans.catalog import inventory, search
from lakeweir.plans.cdc import log
from lakeweir.plans.listing import get_equivalent_sql
from lakeweir.plans.telemetry import clusters, monitoring
from lakeweir.sources import datasets
from lakeweir.sources.files import SharedPath
from lakeweir.sources.folder_table import FolderTable
from lakeweir.sources.message_log import (
    FileLog,
    KafkaLog,
    from_kafka_columns,
    to_kafka_columns,
)
from lakeweir.sources.scratch import create_literal_df, materialize
from lakeweir.streaming import progress
from lakeweir.streaming.alerts import AlertWatcher
from lakeweir.streaming.runner import run_batches
from lakeweir.streaming.topics import mirror_topics
from tests.support.frames import (
    add_dataset_file,
    assert_matches_sql,
    assert_rows,
    at,
    create_dataset_df,
    load,
    session_settings,
)

RECORD = {
    "topic": "json.a",
    "partition_no": 0,
    "offset_no": 1,
    "produced_at": at(0),
    "msg_key": None,
    "msg_value": b"",
}


def split_into_shuffled_batches(data_dir, name):
    rows = load(data_dir, name)
    rows += rows[::5]
    random.Random(8).shuffle(rows)
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize(
    ("plan", "name"),
    [
        (log.topic_counts_stream, "change_records"),
        (clusters.yarn_export_stream, "yarn_responses"),
        (clusters.yarn_app_state_stream, "yarn_responses"),
        (monitoring.alert_transitions_stream, "bean_readings"),
        (search.ngram_index_stream, "asset_crawls"),
    ],
)
def test_results_are_unaffected_by_late_rows_duplicates_and_replays(
    spark, data_dir, tmp_path, monkeypatch, plan, name
):
    """Run each batch three times: interrupted after its first commit, interrupted after its last, and to completion."""
    batch_names = []
    original_merge = FolderTable.merge

    def run_with_replays(stream, checkpoint, handle):
        def replay_batch(batch_df, batch_name):
            first_commit = iter([True])

            def merge_once(table, *args):
                if next(first_commit, False):
                    original_merge(table, *args)

            with monkeypatch.context() as first_attempt:
                first_attempt.setattr(FolderTable, "merge", merge_once)
                handle(batch_df, batch_name)
            handle(batch_df, batch_name)
            handle(batch_df, batch_name)
            batch_names.append(batch_name)

        run_batches(stream, checkpoint, replay_batch)

    for rows in split_into_shuffled_batches(data_dir, name):
        add_dataset_file(tmp_path, name, rows)
    monkeypatch.setattr(datasets, "DEFAULT_BATCH_BYTES", 1)
    monkeypatch.setattr(workspace, "run_batches", run_with_replays)
    assert_matches_sql(
        plan(spark, str(tmp_path)), get_equivalent_sql(plan), str(tmp_path)
    )
    assert len(set(batch_names)) == 3


def test_late_readings_add_and_retract_alert_transitions(spark, lake):
    watcher = AlertWatcher(lake)
    series = {
        "instance_name": "namenode",
        "bean": "rpc",
        "attribute_name": "RpcQueueTimeAvgTime",
    }
    day = 86_400
    steps = [
        ({0: 2000, 15: 2500}, [(0, "warning")]),
        ({}, [(0, "warning")]),
        ({9 * day: 1500, 10 * day: 5}, [(0, "warning"), (10 * day, "normal")]),
        (
            {day: 1},
            [
                (0, "warning"),
                (day, "normal"),
                (9 * day, "warning"),
                (10 * day, "normal"),
            ],
        ),
        ({day: 1001, -15: 3000}, [(-15, "warning"), (10 * day, "normal")]),
    ]
    for batch_id, (values, expected) in enumerate(steps):
        readings = [
            series | {"scraped_at": at(second), "number_value": value}
            for second, value in values.items()
        ]
        watcher.apply_batch(
            create_dataset_df(spark, "bean_readings", readings), str(batch_id)
        )
        transitions_df = watcher.transitions.read().select("scraped_at", "severity")
        assert_rows(
            transitions_df, [(at(second), severity) for second, severity in expected]
        )


def test_catalog_ingest_is_order_independent_and_idempotent(spark, data_dir, lake):
    batches = [
        create_dataset_df(spark, "asset_crawls", rows)
        for rows in split_into_shuffled_batches(data_dir, "asset_crawls")
    ]
    for crawls_df in [*batches, batches[0]]:
        catalog = AssetCatalog(lake, inventory.PLATFORM_FILTERS)
        catalog.ingest(crawls_df)
    assert_matches_sql(
        catalog.entries.read(), get_equivalent_sql(inventory.catalog_ingest), data_dir
    )


def test_batch_cleans_up_only_its_own_scratch_files(spark, tmp_path):
    unrelated_df = materialize(spark.range(3))
    scratch_files = []
    add_dataset_file(tmp_path, "change_records", [RECORD])
    stream = datasets.stream_dataset(spark, str(tmp_path), "change_records")
    run_batches(
        stream,
        str(tmp_path / "checkpoint"),
        lambda batch_df, _: scratch_files.extend(materialize(batch_df).inputFiles()),
    )
    assert scratch_files and not any(
        SharedPath(spark, path).exists() for path in scratch_files
    )
    assert unrelated_df.count() == 3


def test_topic_mirror_resumes_without_duplicating_or_losing_records(spark, tmp_path):
    source = FileLog(str(tmp_path / "change_records.parquet"))
    target = FileLog(str(tmp_path / "copy"))
    batches = [
        [RECORD | {"topic": "old.json.a"}, RECORD | {"topic": "JSON.a"}],
        [RECORD] * 2,
        [RECORD | {"topic": "json=1"}],
    ]
    for expected_count, records in zip((0, 2, 3), batches, strict=True):
        add_dataset_file(tmp_path, "change_records", records)
        mirror_topics(spark, source, target, "json.*", str(tmp_path / "checkpoint"))
        assert target.read(spark).count() == expected_count
    assert_rows(target.read(spark), batches[1] + batches[2])
    assert spark.read.parquet(f"{target.path}/topic=json.a").count() == 2


@pytest.mark.parametrize(
    ("settings", "batches"), [({}, [1, 2]), ({datasets.FILE_AGE_SETTING: "30d"}, [1])]
)
def test_late_file_is_read_unless_max_file_age_is_set(
    spark, tmp_path, settings, batches
):
    def process_available_files():
        with session_settings(spark, settings):
            stream = datasets.stream_dataset(spark, str(tmp_path), "change_records")
        run_batches(
            stream,
            str(tmp_path / "checkpoint"),
            lambda batch_df, _: row_counts.append(batch_df.count()),
        )

    row_counts = []
    dataset_dir = tmp_path / "change_records.parquet"
    add_dataset_file(tmp_path, "change_records", [RECORD])
    process_available_files()
    existing_files = set(dataset_dir.iterdir())
    add_dataset_file(tmp_path, "change_records", [RECORD] * 2)
    for late_file in set(dataset_dir.iterdir()) - existing_files:
        os.utime(late_file, (86_400, 86_400))
    process_available_files()
    assert row_counts == batches


def test_failed_stream_records_progress_and_error(spark, tmp_path):
    def fail_on_third_batch(batch_df, batch_name):
        if batch_df.count() and batch_name.endswith("/2"):
            raise OSError("disk full")

    for _ in range(3):
        add_dataset_file(tmp_path, "change_records", [RECORD] * 2)
    stream = datasets.stream_dataset(
        spark, str(tmp_path), "change_records", max_bytes=1
    )
    events_path = str(tmp_path / "events")
    with pytest.raises(StreamingQueryException), progress.record_events(
        spark, "watched", events_path
    ):
        run_batches(
            stream,
            str(tmp_path / "other"),
            lambda batch_df, _: batch_df.count(),
            name="other",
        )
        run_batches(
            stream, str(tmp_path / "checkpoint"), fail_on_third_batch, name="watched"
        )
    events_df = progress.read_events(spark, events_path).selectExpr(
        "event_kind", "input_rows", "contains(error_text, 'disk full')"
    )
    assert_rows(
        events_df,
        [
            ("started", 0, None),
            ("progress", 2, None),
            ("progress", 2, None),
            ("terminated", 0, True),
        ],
    )


def test_stream_with_trigger_interval_keeps_running_and_records_idle_events(
    spark, tmp_path, monkeypatch
):
    original_on_idle = progress._StreamEventRecorder.onQueryIdle

    def stop_when_idle(recorder, event):
        original_on_idle(recorder, event)
        for query in spark.streams.active:
            Thread(target=query.stop).start()

    monkeypatch.setattr(progress._StreamEventRecorder, "onQueryIdle", stop_when_idle)
    add_dataset_file(tmp_path, "change_records", [RECORD])
    stream = datasets.stream_dataset(spark, str(tmp_path), "change_records")
    events_path = str(tmp_path / "events")
    short_idle_conf = {"spark.sql.streaming.noDataProgressEventInterval": "1"}
    with session_settings(spark, short_idle_conf), progress.record_events(
        spark, "idler", events_path
    ):
        run_batches(
            stream,
            str(tmp_path / "checkpoint"),
            lambda batch_df, _: batch_df.count(),
            "100 milliseconds",
            "idler",
        )
    event_kinds = {
        row.event_kind for row in progress.read_events(spark, events_path).collect()
    }
    assert event_kinds == {"started", "progress", "idle", "terminated"}


def test_kafka_options_limit_batch_size_and_tolerate_data_loss():
    options = KafkaLog(
        "broker.test:9092", client_options={"security.protocol": "SSL"}
    ).reader_options(500)
    expected = {
        "kafka.bootstrap.servers": "broker.test:9092",
        "kafka.security.protocol": "SSL",
    }
    expected |= {
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    assert expected.items() <= options.items()


def test_kafka_round_trip_preserves_topic_partition_and_payload(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = from_kafka_columns(
        create_literal_df(spark, [(None, b"", "json.a", 0, 1, at(0))], schema)
    )
    assert_rows(records_df, [RECORD])
    assert_rows(
        to_kafka_columns(records_df),
        [{"topic": "json.a", "partition": 0, "key": None, "value": b""}],
    )
