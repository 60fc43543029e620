"""Tests for the snapshot job and relational database reads, using Derby embedded in the test JVM."""

import uuid
from datetime import date
from decimal import Decimal

import duckdb
import pytest

from lakeweir.ingest import bronze
from lakeweir.ingest.connectors import ExportedSource
from lakeweir.ingest.snapshot import TableLoad, discover_loads, load_tables
from lakeweir.ingest.source_table import SourceTable, parse_table_list
from lakeweir.plans.catalog.inventory import table_profile
from lakeweir.plans.ingest.snapshots import snapshot_load_tables
from tests.support.frames import assert_rows, at, load

SCHEMA = (
    "id bigint, note string, price decimal(12,8), day date, seen timestamp, nothing int"
)
ROWS = [
    *[
        (n, f" {n} ", Decimal(n) / 8, date(2025, 1, 1 + n % 28), at(n + 0.000001), None)
        for n in range(0, 101, 5)
    ],
    *[(None, "", None, None, None, None), (50, None, None, None, None, None)] * 2,
]


def test_unreadable_key_metadata_fails_only_affected_table(spark, lake, data_dir):
    class RestrictedSource(ExportedSource):
        def key_usage(self, tables):
            if tables[0].database == "locked":
                raise PermissionError("no access")
            return super().key_usage(tables)

    source = RestrictedSource(
        spark,
        data_dir,
        "db-main",
        {"locked.a": "src_single", "store.tb_lower": "src_single"},
    )
    report = load_tables(
        source,
        lake,
        discover_loads(source, parse_table_list("locked.a,store.tb_lower")),
        at(0),
    )
    assert [result.error_text for result in report.results] == [
        "PermissionError: no access",
        None,
    ]


def test_post_write_failure_reports_no_counts(spark, lake, data_dir):
    def raise_lineage_error(table_load, df):
        raise OSError("lineage table is full")

    source = ExportedSource(
        spark, data_dir, "db-main", {"store.tb_lower": "src_single"}
    )
    [result] = load_tables(
        source,
        lake,
        [TableLoad(SourceTable("store.tb_lower"))],
        at(0),
        on_loaded=raise_lineage_error,
    ).results
    assert (result.status, result.row_count, result.column_count) == (
        "failed",
        None,
        None,
    )


def test_rejects_source_column_colliding_with_audit_column(spark, lake):
    with pytest.raises(ValueError, match="Row_Key"):
        bronze.write_snapshot(
            lake.table("a.b"),
            spark.range(1).selectExpr("id", "id AS Row_Key"),
            ["id"],
            at(0),
        )


def test_table_lists_are_trimmed_and_names_derived():
    first, second = parse_table_list(" Shop.Orders,,\n\tShop.dbo.Items ,Shop.Orders")
    assert (first.bronze_name, first.topic("cdc")) == (
        "shop_bronze.orders",
        "cdc.Shop.Orders",
    )
    assert (second.bronze_name, second.topic("cdc")) == (
        "shop_bronze.items",
        "cdc.Shop.dbo.Items",
    )


@pytest.mark.parametrize(
    "table_list", [" , ", "orders", "a..b", "a.b.c.d", "a/b.c", "a.b,A.B"]
)
def test_rejects_invalid_table_lists(table_list):
    with pytest.raises(ValueError):
        parse_table_list(table_list)


def test_load_report_includes_all_listed_tables(spark, data_dir):
    single_count, composite_count, keyless_count = (
        len(load(data_dir, f"src_{name}"))
        for name in ("single", "composite", "keyless")
    )
    expected = [
        ("tb_lower", "loaded", "id", "id", single_count, 19, None),
        ("tb_gone", "failed", None, None, None, None, True),
        (
            "TB_COMPOSITE_KEY",
            "loaded",
            "id,date1,integer1,char36",
            "id",
            composite_count,
            19,
            None,
        ),
        ("tb_keyless", "loaded", None, "id", keyless_count, 18, None),
    ]
    report_df = snapshot_load_tables(spark, data_dir).selectExpr(
        "* EXCEPT (error_text)", "error_text <> ''"
    )
    assert_rows(
        report_df,
        [
            (f"store.{name}", f"lake.store_bronze.{name.lower()}", *rest)
            for name, *rest in expected
        ],
    )


def test_table_profile_reports_row_count_column_count_and_size(spark, tmp_path):
    row_counts = {
        "src_single": 0,
        "src_composite": 1,
        "src_keyless": 5,
        "change_records": 300,
    }
    expected = []
    for name, count in row_counts.items():
        spark.range(count).selectExpr(
            "int(NULL) AS a", "struct(id, 1) AS b"
        ).write.parquet(f"{tmp_path}/{name}.parquet")
        size_bytes = sum(
            path.stat().st_size
            for path in (tmp_path / f"{name}.parquet").glob("part-*")
        )
        expected.append((name, count, 2, size_bytes))
    assert_rows(table_profile(spark, str(tmp_path)), expected)
