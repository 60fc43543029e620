"""Small edge-case datasets covering ties, boundary values, nulls, duplicates and malformed text.

All data is synthetic, and the malformed values are intentional.
"""

from __future__ import annotations

import json
import random
from itertools import product
from pathlib import Path
from typing import Any

from tests.support.frames import add_dataset_file, at

NAN, INF = float("nan"), float("inf")

Rows = list[dict[str, Any]]


def write_datasets(data_dir: Path, seed: int) -> None:
    """Generate the edge-case datasets from ``seed`` and write them to ``data_dir``."""
    chance = random.Random(seed)
    columns = _generate_column_catalog(chance)
    datasets = {
        "column_catalog": columns,
        "key_usage": _generate_key_usage(chance, columns),
        "job_runs": _generate_job_runs(chance),
    }
    datasets["schema_registry"] = _generate_schema_registry(chance)
    for generate_rows in (
        _change_records,
        _yarn_responses,
        _graphite_lines,
        _bean_readings,
        _asset_crawls,
    ):
        rows = generate_rows(chance)
        datasets[generate_rows.__name__.lstrip("_")] = rows + rows[::4]
    for name, rows in datasets.items():
        add_dataset_file(data_dir, name, chance.sample(rows, len(rows)))


def _choose_random_values(
    chance: random.Random, **options: list[Any]
) -> dict[str, Any]:
    return {name: chance.choice(values) for name, values in options.items()}


def _generate_column_catalog(chance: random.Random) -> Rows:
    types = """INT(11) UNSIGNED;int;bigint unsigned;tinyint(1);mediumint;decimal;DECIMAL(9);
        decimal(038, 02);decimal(39,1);enum('a(b)','int');set();Date;datetime2;timestamp(6);
        time;money;real;bit;image;blob;int_ish;boolean;;text"""
    rows = []
    tables = product(
        ("mysql", "mssql", "oracle"),
        ("shop", "SHOP", "주문"),
        ("a", "A", "a ", "É", "é"),
    )
    for server, schema, table in tables:
        for position in chance.sample(range(1, 30), chance.randrange(1, 6)):
            column_type = chance.choice(types.split(";")).strip()
            table_fields = {
                "server_name": server,
                "dialect": server,
                "table_schema": schema,
                "table_name": table,
            }
            column_fields = {
                "ordinal_position": position,
                "column_type": column_type,
                "data_type": column_type.partition("(")[0],
            }
            random_fields = _choose_random_values(
                chance,
                column_name=["id", "ID", "a,b", "이름"],
                column_key=["PRI", "pri", "MUL", "", None],
                extra=[
                    "auto_increment",
                    "identity",
                    "IDENTITY(1,1)",
                    "",
                    "",
                    None,
                    None,
                ],
                is_nullable=["YES", "NO", "yes"],
                column_default=[None, ""],
                character_maximum_length=[None, None, -1, 20],
                numeric_precision=[None, 10],
                numeric_scale=[None, 0],
            )
            rows.append(table_fields | column_fields | random_fields)
    return rows


def _generate_key_usage(chance: random.Random, columns: Rows) -> Rows:
    constraint_names = [
        "PRIMARY",
        "pk",
        "PK_a",
        "pka",
        "cpk",
        "NPK_1",
        "a_PK",
        "apk",
        "fk_pk_a",
    ]
    return [
        column
        | _choose_random_values(
            chance,
            constraint_name=constraint_names,
            constraint_type=["PRIMARY KEY", "UNIQUE"],
            ordinal_position=[1, 2],
        )
        for column in chance.sample(columns, len(columns) // 2)
    ]


def _generate_job_runs(chance: random.Random) -> Rows:
    table_names = [
        "a.b",
        "A.B",
        " a.b\t",
        "\r\nc.dbo.D\n",
        "",
        " ",
        "a",
        "a.",
        ".b",
        "a..b",
        "a.b.c.d",
        "x y.주문",
    ]
    timestamps = [None, at(-1), at(0), at(60), at(600), at(90_000.5), at(400_000)]
    return [
        {
            "run_id": run_id,
            "task_id": "load",
            "table_list": ",".join(chance.choices(table_names, k=run_id % 7)) or None,
        }
        | _choose_random_values(
            chance,
            dag_id=["notebook", "Notebook", "other"],
            cluster_name=["east", "west", "gone", None],
        )
        | _choose_random_values(
            chance,
            run_state=["success", "failed", "failed", "FAILED", None],
            started_at=timestamps,
            ended_at=timestamps,
        )
        | _choose_random_values(
            chance,
            catalog_name=["lake", "Lake", f"own{run_id}", None],
            topic_prefix=["local", "", None],
        )
        for run_id in range(120)
    ]


def _generate_schema_registry(chance: random.Random) -> Rows:
    date_type = {"type": "int", "connect.name": "io.debezium.time.Date"}
    types = [
        "long",
        ["null", "long"],
        ["string", "null"],
        date_type,
        [date_type, "null"],
        {"type": "bytes"},
        ["int", "long"],
    ]

    def generate_schema_json() -> str:
        fields = [
            _choose_random_values(chance, name=["id", "ID", "note", "day"], type=types)
            for _ in range(chance.randrange(5))
        ]
        row_schema = {"type": "record", "name": "Value", "fields": fields}
        inline_type = chance.choice(
            [
                ["null", row_schema],
                [row_schema, "null"],
                [row_schema, "null"],
                row_schema,
            ]
        )
        images = zip(
            chance.sample(["before", "after"], 2),
            chance.sample([inline_type, ["null", "Value"]], 2),
            strict=True,
        )
        envelope = {
            "type": "record",
            "fields": [{"name": name, "type": avro_type} for name, avro_type in images],
        }
        schema_json = json.dumps(envelope, indent=chance.choice([None, 2]))
        return chance.choice([schema_json] * 8 + [schema_json[:-1], '"string"'])

    versions = enumerate(
        product(
            ("a-value", "A-value", "b-value"), (1, 2, 5, 6, 7, 20_000, 40_000, 40_001)
        )
    )
    return [
        {
            "schema_id": schema_id,
            "subject": subject,
            "version_no": version,
            "schema_json": generate_schema_json(),
        }
        for schema_id, (subject, version) in versions
    ]


def _change_records(chance: random.Random) -> Rows:
    messages = [
        None,
        b"",
        b"\0\0\0\0",
        b"\0\0\0\0\1",
        b"\0\xff\xff\xff\xffrest",
        b"\1\0\0\0\1",
    ]
    topics = [
        "local.store.tb_lower",
        "local.store.TB_LOWER",
        "json",
        "json.a",
        "JSON.a",
        "_internal",
    ]
    offsets = [*range(16_378, 16_390), 0, 2**40]
    timestamps = [
        at(-86_400.000001),
        at(-86_400),
        at(-0.000001),
        at(0),
        at(299.999999),
        at(300),
        at(86_400),
    ]
    return [
        {"topic": topic, "partition_no": partition, "offset_no": offset}
        | _choose_random_values(
            chance, produced_at=timestamps, msg_key=messages, msg_value=messages
        )
        for topic, partition in product(topics, (0, 1))
        for offset in chance.sample(offsets, 10)
    ]


def _yarn_responses(chance: random.Random) -> Rows:
    def sample_fields(**options: list[Any]) -> dict[str, Any]:
        return {
            name: value
            for name, value in _choose_random_values(chance, **options).items()
            if chance.random() < 0.9
        }

    def generate_app() -> dict[str, Any]:
        identity_options = {
            "id": ["a1", "a2", "A1", None],
            "name": ["notebook", "Notebook", "sql_gateway", None],
            "user": ["", "kim"],
        }
        time_options = {
            "startedTime": [0, 1767225299999, 1767225300000],
            "launchTime": [0, 2**53 + 1],
            "elapsedTime": [None, 5],
        }
        return sample_fields(
            **identity_options,
            **time_options,
            state=["RUNNING", "RUNNING", "running"],
            trackingUrl=["x", "y"],
            extra=[[{}]],
        )

    def generate_body(path: str) -> dict[str, Any]:
        count_options = dict.fromkeys(
            ("allocatedMB", "totalMB", "containersPending", "lostNodes", "totalNodes"),
            [0, 3, 8, None],
        )
        key, content = {
            "info": (
                "clusterInfo",
                sample_fields(
                    id=[2**62, None],
                    state=["STARTED"],
                    haState=["", None],
                    hadoopVersion=["3.4"],
                ),
            ),
            "metrics": (
                "clusterMetrics",
                sample_fields(
                    **count_options,
                    appsKilled=[1, 1.5, "2", True, [3]],
                    availableMB=[2**45],
                ),
            ),
        }.get(
            path,
            (
                "apps",
                sample_fields(
                    app=[
                        None,
                        [],
                        *[
                            [
                                generate_app(),
                                None,
                                generate_app(),
                                generate_app(),
                                generate_app(),
                            ]
                        ]
                        * 5,
                    ]
                ),
            ),
        )
        return sample_fields(**{key: [None, {}, *[content] * 6]})

    rows = []
    paths = ("info", "metrics", "apps", "nodes")
    for cluster, offset_seconds, path in product(
        ("east", "west"), (-0.5, *range(0, 900, 60), 86_400), paths
    ):
        body = json.dumps(generate_body(path))
        malformed_bodies = [
            body[:-1],
            body + "x",
            body + "}",
            f"[{body}]",
            body.replace('"', "'") + " ",
            "",
            None,
            "null",
        ]
        response = {
            "cluster_name": cluster,
            "scraped_at": at(offset_seconds),
            "api_path": f"/ws/v1/cluster/{path}",
        }
        rows.append(
            response
            | _choose_random_values(
                chance,
                http_status=[200] * 12 + [500, None],
                body=[f" {body}\n"] * 24 + malformed_bodies,
            )
        )
    return rows


def _graphite_lines(chance: random.Random) -> Rows:
    applications = [
        "prod.a",
        "dev.a.b",
        "PROD.a",
        "a",
        "prod.",
        "prod.a.driver.executor",
        "dev.집계.7",
    ]
    metrics = """
        driver.BlockManager.x driver.spark.streaming.x.y driver.sparkXstreaming.x driver.JVMCPU.driver.appStatus.
        driver.executor.1.executor.runTime.count 10.executor.runTime.count 10.executor.jvmGCTime.count
        010.executor.jvmGCTime.count 3.CodeGenerator.4.JVMCPU.x 3.Other.x x.executor.runTime.count
    """.split()
    values = ["0", "5", "7", "-2.5", "1.2E+01", "1e999", "NaN", "+1", "0x10", ""]
    timestamps = [
        "0",
        "1767225599",
        "1767225600",
        "1767225614",
        "1767225615",
        "1767229200",
        "1767225600000",
        "5 ",
        "5\n",
    ]
    lines = [
        f"{chance.choice(applications)}.{chance.choice(metrics)} {chance.choice(values)} {chance.choice(timestamps)}"
        for _ in range(2500)
    ]
    return [
        {"received_at": at(0), "raw_line": line}
        for line in [*lines, None, "", "a b.driver.JVMCPU.x 1 1"]
    ]


def _bean_readings(chance: random.Random) -> Rows:
    topic_bean_prefix = (
        "kafka.server:type=BrokerTopicMetrics,name=MessagesInPerSec,topic="
    )
    monitored_beans = {
        "Hadoop:service=NameNode,name=JvmMetrics": {
            "GcTimeMillis": [0, 10, 20.5, 400],
            "MemHeapUsedM": [89, *[90, 95] * 12],
            "MemHeapMaxM": [0, *[100] * 20],
        },
        "Hadoop:service=NameNode,name=FSNamesystem": {
            "CapacityUsed": [10, 85, 86],
            "CapacityRemaining": [9, 10],
            "CapacityTotal": [0, -1, 100, 100, 100],
            "UnderReplicatedBlocks": [0, *[1] * 12],
            "MissingBlocks": [0, 1],
        },
        "Hadoop:service=Other,name=RpcActivityForPort80": {
            "RpcQueueTimeAvgTime": [99.9, 100, 1000, 1000.5, 3000, 3001],
            "NumOpenConnections": [3, 4, 5, 6, 9, 12, 40],
        },
        "kafka.controller:type=KafkaController,name=ActiveControllerCount": {
            "Value": [0, 1]
        },
        **{
            topic_bean_prefix + topic: {"Count": [0, 5, 9]}
            for topic in ("a", "A", "", "a,partition=1")
        },
    }
    rows = []
    for instance in ("one", "two"):
        offset_seconds = -900.0
        for _ in range(90):
            offset_seconds += chance.choice(
                [15] * 8 + [0.000001, 7.5, 22.499999, 22.5, 37.5, 60, 60.000001, 300]
            )
            scrape = {
                "instance_name": instance,
                "job_name": "hdfs",
                "scraped_at": at(offset_seconds),
            }
            series = [
                (bean, name, values)
                for bean, attributes in monitored_beans.items()
                for name, values in attributes.items()
            ]
            rows += [
                scrape
                | {"bean": bean, "attribute_name": name}
                | _choose_random_values(
                    chance,
                    cluster_name=["c"] * 9 + [None],
                    number_value=values * 9 + [None, NAN, INF, -INF],
                )
                for bean, name, values in series + chance.sample(series, 2)
            ]
    return rows + _generate_bean_name_cases(chance)


def _generate_bean_name_cases(chance: random.Random) -> Rows:
    beans = """
        Hadoop:service=DataNode,name=MetricsSystem,sub=Stats Hadoop:service=Other,name=MetricsSystem,sub=Stats
        Hadoop:service=NameNode,name=FS.State-1,sub=x Hadoop:name=JvmMetrics,service=NameNode
        Hadoop:service=,name=JvmMetrics Hadoop:service=X,name=RpcActivityForPortX
        Hadoop:service=DataNode,name=UgiMetrics Hadoop:service=DataNode,name=A--b
        Hadoop:service=NameNode,name=RpcDetailedActivity kafka.metadata:type=A-b,name=C
        kafka.raft:type=raft-metrics,name= kafka.controller:type=ControllerEventManager,name=Q java.lang:type=Memory
        kafka.server:type=app-info no-colon kafka.consumer:type=app-info,client-id=C
        kafka.producer:type=app-info,client-id=C,topic=T kafka.producer:id=1,type=x
        kafka.consumer:type=m,client-id=C,topic=T,partition=1 kafka.producer:type=m,client-id=C,topic=T,partition=1
        kafka.consumer:type=m,client-id=$1,node-id=n kafka.consumer:type=m,client-id=
        kafka.a.b:type=T,name=N,a1=x,a=y=z kafka.log:type=T,name=N,A-a=1,b=2,c=3,d=4
        kafka.log:type=T,name=N,a=1,b=2,c=3,d=4,e=5 kafka.log:type=T,name=N,a=
    """
    attributes = [
        "Value",
        "Count",
        "value",
        "50thPercentile",
        "thPercentile",
        "HeapMemoryUsage.used",
        "tag.HA_StateG1 Old",
    ]
    return [
        {
            "instance_name": "names",
            "job_name": job,
            "scraped_at": at(0),
            "bean": bean,
            "attribute_name": attribute,
        }
        | _choose_random_values(
            chance,
            number_value=[1.5, 2, NAN, INF, None],
            text_value=[None, None, "", "a=$1,b"],
        )
        for job, bean, attribute in product(
            ("broker", "client", "controller"), beans.split(), attributes
        )
    ]


def _asset_crawls(chance: random.Random) -> Rows:
    urns = [f"urn{number}" for number in range(40)] + ["URN1", "urnＡ", "urn𠀀"]
    descriptions = [
        None,
        "",
        "x",
        "aaa Order ship",
        "refund ledger, ware-house",
        "고객 정산 주문서",
        "café 𠀀𠀁𠀂 ½2",
    ]
    return [
        {"urn": urn, "recipe": recipe, "crawled_at": at(offset_seconds)}
        | _choose_random_values(
            chance,
            platform=["mysql", "glue", "kafka"],
            table_name=["svc_a", "MART_b_Temp", "x__dbt_tmp", "x"],
        )
        | _choose_random_values(
            chance,
            database_name=["store", "Analytics", "store2", "a_GOLDEN", None],
            description=descriptions,
        )
        | _choose_random_values(
            chance, browse_path=[None, "", "/", "a//b/", "/a", "/A/ /c", "/a/b/c"]
        )
        | _choose_random_values(
            chance, field_descriptions=[None, [], chance.choices(descriptions, k=3)]
        )
        | _choose_random_values(
            chance,
            upstreams=[
                None,
                *[
                    chance.choices([*urns, urn, None, "uncrawled"], k=k)
                    for k in (0, 1, 1, 1, 3)
                ],
            ],
        )
        for recipe, offset_seconds in product(("a", "b", "B"), (0, 1, 7200, 90_000))
        for urn in chance.sample(urns, 15)
    ]
