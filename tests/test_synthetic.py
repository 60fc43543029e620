"""Tests that synthetic tables conform to their declared types and synthetic change logs replay without conflicts."""

import math
import uuid
from collections import Counter
from datetime import date

import pytest

from lakeweir.plans import store
from lakeweir.plans.ingest import generated
from lakeweir.sources.scratch import create_literal_df
from lakeweir.synthetic.tables import ChangeRates, generate_changes, generate_table
from lakeweir.synthetic.values import ColumnSpec, build_column_specs
from tests.support.frames import (
    assert_rows,
    create_dataset_df,
    collect_as_dicts,
    load,
    session_settings,
)

ID = ColumnSpec("id", "bigint", "bigint", is_key=True)
NOTE_SPEC = ColumnSpec("note", "varchar", "string", length=5)
ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.sql.shuffle.partitions": "5",
}


def get_non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def assert_valid_change_log(log, active_keys, keys=("id",)):
    active_keys, seen_keys = set(active_keys), set(active_keys)
    assert len({change["seq"] for change in log}) == len(log)
    for change in sorted(log, key=lambda change: change["seq"]):
        key = tuple(change[name] for name in keys)
        assert key not in seen_keys if change["op"] == "c" else key in active_keys
        seen_keys.add(key)
        (active_keys.remove if change["op"] == "d" else active_keys.add)(key)


def test_generated_table_conforms_to_catalog_schema(spark, data_dir):
    rows = collect_as_dicts(generated.generate_table(spark, data_dir))
    row_count = len(load(data_dir, "src_single"))
    assert sorted(row["id"] for row in rows) == list(range(1, row_count + 1))
    for name in rows[0].keys() - {"id"}:
        assert abs(
            row_count - len(get_non_null_values(rows, name)) - row_count / 10
        ) <= 1.5 * math.sqrt(row_count)
    limits = {
        "integer1": 2**31,
        "unsigned_int": 2**31,
        "integer2": 2**63,
        "float1": 1e4,
        "double1": 1e6,
        "decimal1": 10**4,
    }
    for name, limit in limits.items():
        assert (
            0 <= min(get_non_null_values(rows, name)) < limit / 4
            and limit * 3 / 4 < max(get_non_null_values(rows, name)) < limit
        )
    for name, scale in {"float1": 2, "double1": 3}.items():
        assert all(
            value > 0 and value == round(value, scale)
            for value in get_non_null_values(rows, name)
        )
    for name, max_length in {
        "char36": 36,
        "varchar36": 36,
        "text1": 255,
        "blob1": 1024,
    }.items():
        lengths = [len(value) for value in get_non_null_values(rows, name)]
        assert (
            1 <= min(lengths) < max_length / 4
            and max_length * 3 / 4 < max(lengths) <= max_length
        )
    for name in ("date1", "datetime1", "create_datetime", "update_timestamp"):
        assert {value.year for value in get_non_null_values(rows, name)} == set(
            range(2020, 2026)
        )
    assert {value.date() for value in get_non_null_values(rows, "time1")} == {
        date(1970, 1, 1)
    }
    assert set(get_non_null_values(rows, "boolean1")) == {False, True}


def test_generate_table_supports_mysql_and_mssql_types(spark):
    types_by_dialect = {
        "mysql": "char(36)|tinyint|smallint|json|varchar(4000)|decimal(9)|decimal(38,38)|decimal(65,30)|boolean",
        "mssql": "bit|tinyint|real|money|numeric|uniqueidentifier|nvarchar|time|varbinary|datetime2",
    }
    types = [
        (dialect, name)
        for dialect, names in types_by_dialect.items()
        for name in names.split("|")
    ]
    catalog = [
        {
            "dialect": dialect,
            "column_name": f"{dialect} {name}",
            "ordinal_position": position,
            "is_nullable": "NO",
        }
        | {
            "column_type": name,
            "data_type": name.partition("(")[0],
            "character_maximum_length": 7,
        }
        for position, (dialect, name) in enumerate(types)
    ]
    specs = build_column_specs(
        create_dataset_df(spark, "column_catalog", catalog), keys=["mysql char(36)"]
    )
    rows = collect_as_dicts(generate_table(spark, specs, 300, seed=1))
    assert not any(None in row.values() for row in rows)
    for name in ("mysql char(36)", "mssql uniqueidentifier"):
        assert (
            len(
                {
                    uuid.UUID(value)
                    for value in get_non_null_values(rows, name)
                    if uuid.UUID(value).version == 4
                }
            )
            == 300
        )
    max_lengths = {
        "mysql json": 50,
        "mysql varchar(4000)": 1000,
        "mssql nvarchar": 7,
        "mssql varbinary": 7,
    }
    for name, max_length in max_lengths.items():
        assert (
            0.9 * max_length
            < max(map(len, get_non_null_values(rows, name)))
            <= max_length
        )
    assert max(get_non_null_values(rows, "mysql tinyint")) <= 127
    assert min(get_non_null_values(rows, "mysql decimal(38,38)")) > 0


def test_rejects_table_missing_from_catalog(spark):
    with pytest.raises(LookupError):
        build_column_specs(create_dataset_df(spark, "column_catalog", []))


def test_seed_determines_rows_regardless_of_partitioning(spark):
    def generate(seed):
        return generate_table(spark, [ID, NOTE_SPEC], 200, seed), generate_changes(
            spark.range(50), [ID, NOTE_SPEC], 200, seed
        )

    baseline = [collect_as_dicts(df) for df in generate(1)]
    with session_settings(spark, ALTERNATE_PARTITIONING_CONF):
        for actual_df, expected in zip(generate(1), baseline, strict=True):
            assert_rows(actual_df, expected)
    assert (
        collect_as_dicts(generate_table(spark, [ID, NOTE_SPEC], 200, seed=2))
        != baseline[0]
    )


def test_generated_log_is_valid_and_matches_change_rates(spark, data_dir):
    ids = [(row["id"],) for row in load(data_dir, "src_single")]
    log = collect_as_dicts(generated.generate_changes(spark, data_dir))
    assert_valid_change_log(log, ids)
    assert all(1 <= change["seq"] <= len(ids) for change in log)
    assert all(
        change["integer1"] is change["varchar36"] is None
        for change in log
        if change["op"] == "d"
    )
    op_counts = Counter(change["op"] for change in log)
    for op, rate in {"c": 0.6, "u": 0.3, "d": 0.1}.items():
        expected = rate * len(ids)
        assert abs(op_counts[op] - expected) <= 0.1 * expected + 5 * math.sqrt(expected)


@pytest.mark.parametrize("ids", [[], [-5], [1, 2, 40, 2**63 - 1]])
def test_log_is_valid_for_empty_tables_and_boundary_ids(spark, ids):
    source_df = create_literal_df(
        spark, [(row_id, "a") for row_id in ids], "id bigint, code string"
    )
    specs = [
        ID,
        ColumnSpec("code", "char", "string", length=36, is_key=True),
        NOTE_SPEC,
    ]
    log = collect_as_dicts(
        generate_changes(source_df, specs, 300, seed=3, rates=ChangeRates(2, 1, 1))
    )
    assert_valid_change_log(log, [(row_id, "a") for row_id in ids], keys=("id", "code"))
    assert {change["op"] for change in log} == {"c", "u", "d"}


def test_zero_rates_generate_only_inserts(spark):
    changes_df = generate_changes(
        spark.range(10), [ID, NOTE_SPEC], 20, seed=1, rates=ChangeRates(0, 0, 0)
    )
    assert_rows(changes_df.select("seq", "op"), [(seq, "c") for seq in range(1, 21)])


def test_workload_is_valid_for_single_key_composite_key_and_keyless_tables(
    spark, data_dir
):
    workload = collect_as_dicts(generated.generate_workload(spark, data_dir))
    for table_load in (
        store.SINGLE_KEY_LOAD,
        store.COMPOSITE_KEY_LOAD,
        store.KEYLESS_LOAD,
    ):
        rows = load(data_dir, store.EXPORTS[table_load.table.name])
        log = [
            change
            for change in workload
            if change["table_name"] == table_load.table.table
        ]
        inserted_ids = [change["id"] for change in log if change["op"] == "c"]
        assert (
            len(set(inserted_ids) - {row["id"] for row in rows}) == len(inserted_ids)
            or not table_load.keys
        )
        if table_load.keys:
            assert_valid_change_log(
                log,
                [tuple(row[key] for key in table_load.keys) for row in rows],
                table_load.keys,
            )
        for change in log:
            non_null_columns = {name for name in rows[0] if change[name] is not None}
            assert (
                non_null_columns == set(table_load.keys)
                if change["op"] == "d"
                else len(non_null_columns) > 6
            )
        op_counts = Counter(change["op"] for change in log)
        for op, rate in {"c": 0.6, "u": 0.3, "d": 0.1}.items():
            expected = rate * len(rows) if table_load.keys or op == "c" else 0
            assert abs(op_counts[op] - expected) <= 0.1 * expected + 5 * math.sqrt(
                expected
            )


def test_rejects_negative_rates():
    with pytest.raises(ValueError):
        ChangeRates(delete=-1)
