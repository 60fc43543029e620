"""Test the CLI in-process using the test Spark session."""

import io
import json
import re
from pathlib import Path
from urllib.error import HTTPError

import pytest

from lakeweir.cli.main import main
from lakeweir.plans.listing import get_all_plans
from lakeweir.sources import registry
from lakeweir.streaming.progress import read_events
from tests.support import change_model
from tests.support.frames import assert_rows

DOCS_DIR = Path(__file__).parent.parent / "docs"


@pytest.fixture
def run(lake, data_dir, tmp_path, monkeypatch):
    monkeypatch.setenv("LAKEWEIR_LAKE_ROOT", lake.root)
    monkeypatch.setenv("LAKEWEIR_DATA_DIR", data_dir)
    monkeypatch.setenv("LAKEWEIR_CHECKPOINT", str(tmp_path / "checkpoint"))
    monkeypatch.setenv("LAKEWEIR_LOG", f"{data_dir}/change_records.parquet")
    return lambda command: main(command.split())


def test_snapshot_then_changes(spark, run, lake, data_dir, tmp_path, caplog):
    snapshot_command = "snapshot --db-host db-main --export store.tb_lower=src_single --lineage-job nightly --tables"
    assert run(f"{snapshot_command} store.tb_gone,store.tb_lower") == 1
    assert "2 tables: 1 loaded, 1 failed" in caplog.text
    source_args = f"--registry {data_dir}/schema_registry.parquet --source-zone Asia/Seoul --topic-prefix local"
    assert (
        run(f"changes --tables store.tb_lower {source_args} --events {tmp_path}/events")
        == 0
    )
    table = lake.table("store_bronze.tb_lower")
    assert_rows(
        table.read().drop("applied_at"),
        change_model.build_expected_table(data_dir, change_model.SINGLE),
    )
    assert (
        read_events(spark, f"{tmp_path}/events")
        .where("event_kind = 'terminated'")
        .count()
        == 1
    )


def test_json_changes_create_target_table_from_layout(run, lake, data_dir, tmp_path):
    (tmp_path / "layouts.yml").write_text(
        "store.TB_UPPER: {columns: 'ID bigint, CHAR36 string', keys: [ID, CHAR36]}"
    )
    assert (
        run(
            f"changes --tables store.TB_UPPER --topic-prefix json --layouts {tmp_path}/layouts.yml"
        )
        == 0
    )
    expected = change_model.build_expected_table(data_dir, change_model.UPPER)
    assert_rows(lake.table("store_bronze.tb_upper").read().select("row_key"), expected)


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("count-topics", "cdc.topic_counts"),
        ("export-yarn", "telemetry.yarn_samples"),
        ("track-apps", "telemetry.yarn_applications"),
        (
            "export-graphite --environment prod --label site=a",
            "telemetry.graphite_samples",
        ),
        (
            "export-beans --rule-set broker --scrape-job broker --table telemetry.brokers",
            "telemetry.brokers",
        ),
        ("watch-alerts", "telemetry.alert_transitions"),
        ("index-grams", "catalog.description_grams"),
        (
            "generate --db-host db-main --tables store.TB_UPPER --rows 9 --changes 9",
            "store_generated.tb_upper_changes",
        ),
    ],
)
def test_job_populates_output_table(run, lake, line, table):
    assert run(line) == 0
    assert not lake.table(table).read().isEmpty()


def test_loads_catalog_filters_from_file(run, lake, tmp_path):
    (tmp_path / "filters.yml").write_text("mysql: {databases: {deny: ['.*']}}")
    assert run(f"ingest-catalog --filters {tmp_path}/filters.yml") == 0
    platforms = {row.platform for row in lake.table("catalog.assets").read().collect()}
    assert platforms and "mysql" not in platforms


def test_documented_config_examples_are_valid(run, lake, tmp_path):
    examples = re.findall(
        r"```yaml\n(.*?)```", (DOCS_DIR / "operations.md").read_text(), re.DOTALL
    )
    commands = (
        "changes --tables shop.Orders --topic-prefix cdc --layouts",
        "ingest-catalog --filters",
        "watch-alerts --thresholds",
    )
    for index, (command, example) in enumerate(zip(commands, examples, strict=True)):
        (tmp_path / f"{index}.yml").write_text(example)
        assert (
            run(
                f"{command} {tmp_path}/{index}.yml --checkpoint {tmp_path}/checkpoint{index}"
            )
            == 0
        )
    assert lake.table("shop_bronze.orders").read().columns == [
        "id",
        "placed_on",
        "total",
        "applied_at",
        "row_key",
    ]
    severities = {
        row.severity
        for row in lake.table("telemetry.alert_transitions").read().collect()
    }
    assert severities and severities <= {"critical", "warning", "normal"}


def test_every_plan_is_documented():
    assert re.findall(
        r"^\| `(\w+)`", (DOCS_DIR / "plans.md").read_text(), re.MULTILINE
    ) == list(get_all_plans())


def test_reindex_then_search(run, capsys):
    assert run("reindex") == run("search ship --hits 2") == 0
    assert capsys.readouterr().out.count("|ship ") == 2


def test_mirror_and_plan_commands_write_output(spark, run, tmp_path):
    assert run(f"mirror --pattern json.* --to {tmp_path}/copy") == 0
    assert run(f"plan mirror_topics --output {tmp_path}/plan") == 0
    assert (
        spark.read.parquet(f"{tmp_path}/copy").count()
        == spark.read.parquet(f"{tmp_path}/plan").count()
        > 0
    )


@pytest.mark.parametrize(
    ("line", "status"),
    [
        ("--help", 0),
        ("plan --help", 0),
        ("plan unknown", 2),
        ("snapshot --db-host db --tables orders", 2),
        ("snapshot --db-host db --tables a.b --db-type oracle", 2),
        ("changes --tables a.b --topic-prefix p --batch-limit 0", 2),
    ],
)
def test_validates_arguments_before_running(run, line, status):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == status


def test_http_registry_caches_resolved_schemas(spark, monkeypatch):
    responses = {
        "schemas/ids/0": {"schema": '"int"'},
        "schemas/ids/1": {"schema": "message M {}", "schemaType": "PROTOBUF"},
        "subjects/a%2Fb-key/versions/latest": {"schema": '"long"'},
    }
    requested_paths = []

    def fake_urlopen(url, timeout):
        requested_paths.append(url.removeprefix("http://registry.test/"))
        if requested_paths[-1] not in responses:
            raise HTTPError(url, 404, "Not Found", {}, None)
        return io.StringIO(json.dumps(responses[requested_paths[-1]]))

    monkeypatch.setattr(registry, "urlopen", fake_urlopen)
    client = registry.open_registry(spark, "http://registry.test/")
    for _ in range(2):
        assert_rows(
            client.schemas(spark.range(9).selectExpr("id % 3 AS schema_id")),
            [(0, '"int"')],
        )
    assert (
        requested_paths.count("schemas/ids/0"),
        requested_paths.count("schemas/ids/2"),
    ) == (1, 2)
    assert client.newest(["a/b-key", "absent-key"]) == {"a/b-key": '"long"'}
