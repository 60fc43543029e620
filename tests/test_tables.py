"""Tests for atomic commits, stale change handling, and consistent merge semantics across folder and catalog tables."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeweir.sources.catalog_table import CatalogTable, build_merge_statement
from lakeweir.sources.files import SharedPath
from lakeweir.sources.folder_table import FolderTable
from lakeweir.sources.lake import Lake, iceberg_catalog_config
from lakeweir.sources.log_archive import archive_logs, read_log_range
from lakeweir.sources.scratch import (
    materialize_bucketed,
    create_literal_df,
    save,
    shared_folder,
)
from lakeweir.sources.table import partition_by_day
from tests.support.frames import assert_rows, at, get_physical_plan, session_settings

ROW_SCHEMA = "id int, value string"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, _deleted boolean, _position bigint"


class DuckDBTable(CatalogTable):
    """Catalog table backed by DuckDB, since Spark has no built-in table format that supports MERGE."""

    database = None

    def exists(self):
        return (self.name_parts[-1],) in self.database.sql("SHOW TABLES").fetchall()

    def read(self):
        return self.spark.createDataFrame(
            self.database.table(self.name_parts[-1]).to_arrow_table()
        )

    def create(self, df):
        self.database.register("first_rows", df.toArrow())
        self.database.execute(f"CREATE TABLE {self.name_parts[-1]} AS FROM first_rows")

    def _run_merge(self, changes_df, columns, keys):
        self.database.register("changes", changes_df.toArrow())
        self.database.execute(
            build_merge_statement(
                self.name_parts[-1], "changes", columns, keys
            ).replace("`", '"')
        )


@pytest.fixture(params=["folders", "catalog"])
def table(request, spark, tmp_path, monkeypatch):
    if request.param == "catalog":
        monkeypatch.setattr(DuckDBTable, "database", duckdb.connect())
        return DuckDBTable(spark, ("lake", "shop", "orders"), "iceberg")
    return FolderTable(spark, str(tmp_path / "odd [name] {here}"))


@pytest.mark.parametrize("partitioned", [False, True])
def test_out_of_order_and_replayed_merges_keep_highest_position(
    spark, table, partitioned
):
    rng = random.Random(2)
    log = [
        (rng.choice([None, *range(12)]), f"v{position}", rng.random() < 0.4, position)
        for position in range(50)
    ]
    snapshot = [(row_id, "snapshot") for row_id in range(8, 16)]
    (table.create if isinstance(table, CatalogTable) else table.replace)(
        create_literal_df(spark, snapshot, ROW_SCHEMA)
    )
    shuffled = rng.sample(log, len(log))
    batches = [
        {change[0]: change for change in sorted(shuffled[n::4], key=log.index)}.values()
        for n in range(4)
    ]
    for batch in [*batches, batches[0]]:
        table.merge(
            create_literal_df(spark, batch, CHANGE_SCHEMA),
            ["id"],
            F.col("id") % 5 if partitioned else None,
        )
    expected = dict(snapshot) | {
        key: None if deleted else value for key, value, deleted, _ in log
    }
    assert_rows(
        table.read(), [(key, value) for key, value in expected.items() if value]
    )


def test_merge_without_positions_uses_last_write_wins(spark, table):
    for batch in (
        [(1, "a", False), (2, "b", False), (3, "c", True)],
        [(1, None, False)],
        [(2, "b", True)],
    ):
        table.merge(
            create_literal_df(spark, batch, f"{ROW_SCHEMA}, _deleted boolean"), ["id"]
        )
    table.merge(create_literal_df(spark, [(3, "back")], ROW_SCHEMA), ["id"])
    assert_rows(table.read(), [(1, None), (3, "back")])


@pytest.mark.parametrize("partitioned", [False, True])
def test_deferred_merges_are_immediately_visible_and_compaction_preserves_rows(
    spark, table, partitioned
):
    partition = F.col("id") % 2 if partitioned else None

    def merge(*changes, defer=True):
        table.merge(
            create_literal_df(spark, changes, CHANGE_SCHEMA), ["id"], partition, defer
        )

    merge(
        (1, None, True, 5),
        (2, "a", False, 5),
        (3, "b", False, 5),
        (None, "c", False, 5),
        defer=False,
    )
    merge(
        (1, "late", False, 4),
        (2, None, True, 9),
        (4, "first", False, 7),
        (None, "d", False, 6),
    )
    merge((2, "late", False, 8), (4, "tie", False, 7))
    assert_rows(table.read(), [(3, "b"), (4, "tie"), (None, "d")])
    table.settle(partition)
    assert_rows(table.read(), [(3, "b"), (4, "tie"), (None, "d")])
    merge((3, None, True, 9))
    merge((2, "late", False, 8), (3, "late", False, 8), defer=False)
    assert_rows(table.read(), [(4, "tie"), (None, "d")])


def test_deferred_merge_without_positions_uses_last_write_wins(spark, table):
    for batch in (
        [(1, "z", False), (2, "b", False), (3, "c", True)],
        [(1, "a", False), (2, "b", True)],
    ):
        table.merge(
            create_literal_df(spark, batch, f"{ROW_SCHEMA}, _deleted boolean"),
            ["id"],
            defer=True,
        )
    assert_rows(table.read(), [(1, "a")])
    table.merge(create_literal_df(spark, [(2, "back")], ROW_SCHEMA), ["id"])
    assert_rows(table.read(), [(1, "a"), (2, "back")])


def test_spark_parses_merge_statement(spark):
    statement = build_merge_statement(
        "`lake`.`shop`.`orders`", "changes", ["the id", "a.b"], ["the id"]
    )
    assert (
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement).nodeName()
        == "MergeIntoTable"
    )


class TestFolderTable:
    @pytest.fixture
    def orders(self, spark, lake):
        orders = lake.table("shop.orders")
        orders.replace(
            create_literal_df(spark, [(1, "a"), (2, "b")], ROW_SCHEMA),
            {"owner": "shop"},
        )
        return orders

    def test_replace_overwrites_data_and_schema_with_snapshot_isolation(
        self, spark, orders
    ):
        snapshot_df = orders.read()
        orders.replace(spark.range(0))
        assert (orders.read().columns, orders.read().count(), orders.properties()) == (
            ["id"],
            0,
            {},
        )
        assert_rows(snapshot_df, [(1, "a"), (2, "b")])

    def test_failed_write_leaves_table_unchanged(self, spark, orders):
        with pytest.raises(PySparkException):
            orders.replace(
                spark.range(100).where(F.assert_true(F.col("id") < 99).isNull())
            )
        assert (orders.version(), orders.read().count()) == (1, 2)

    def test_merged_table_reads_as_single_scan_and_retains_tombstones(
        self, spark, orders
    ):
        orders.merge(
            create_literal_df(spark, [(1, None, True, 10)], CHANGE_SCHEMA), ["id"]
        )
        plan = get_physical_plan(orders.read())
        assert (
            plan.count("FileScan") == 1
            and "Exchange" not in plan
            and "Join" not in plan
        )
        orders.merge(
            create_literal_df(spark, [(1, "late", False, 9)], CHANGE_SCHEMA), ["id"]
        )
        assert_rows(orders.read(), [(2, "b")])
        assert orders.properties() == {"owner": "shop"}

    def test_merge_rewrites_only_affected_partitions(self, spark, lake):
        def merge_and_list_files(*changes):
            table.merge(
                create_literal_df(spark, changes, "at timestamp, _deleted boolean"),
                ["at"],
                partition_by_day("at"),
            )
            return set(table.read().inputFiles())

        table = lake.table("telemetry.points")
        files_before = merge_and_list_files(
            (at(0), False), (at(86_400), False), (at(-1), False)
        )
        files_after = merge_and_list_files((at(86_401), False), (at(-1), True))
        assert (
            len(files_before),
            len(files_after),
            len(files_before & files_after),
        ) == (3, 2, 1)
        assert merge_and_list_files() == files_after
        assert_rows(table.read(), [[at(0)], [at(86_400)], [at(86_401)]])

    def test_rejects_merge_key_change(self, spark, orders):
        orders.merge(create_literal_df(spark, [(1, "z")], ROW_SCHEMA), ["id"])
        with pytest.raises(ValueError):
            orders.merge(create_literal_df(spark, [(1, "z")], ROW_SCHEMA), ["value"])

    def test_reading_missing_table_raises(self, lake):
        assert not lake.table("shop.nothing").exists()
        with pytest.raises(FileNotFoundError):
            lake.table("shop.nothing").read()


def test_commit_file_is_never_overwritten(spark, tmp_path):
    commit_path = SharedPath(spark, str(tmp_path)) / "commit"
    commit_path.publish_text("première")
    with pytest.raises(FileExistsError):
        commit_path.publish_text("second")
    assert commit_path.read_text() == "première"


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = CatalogTable(
        spark,
        ("spark_catalog", "overwritten", "days"),
        "parquet",
        str(tmp_path / "days"),
    )
    table.create(
        create_literal_df(spark, [(1, "mon"), (2, "tue")], ROW_SCHEMA),
        partition_by=["value"],
    )
    monday_files = set((tmp_path / "days" / "value=mon").iterdir())
    for rows in ([(3, "tue"), (4, "wed")], [(3, "tue"), (4, "wed")], []):
        table.overwrite_partitions(create_literal_df(spark, rows, ROW_SCHEMA))
        assert_rows(table.read(), [(1, "mon"), (3, "tue"), (4, "wed")])
    assert set((tmp_path / "days" / "value=mon").iterdir()) == monday_files


def test_lake_uses_configured_catalog(spark):
    config = iceberg_catalog_config(
        "warehouse", "rest", "/data/lake", {"uri": "http://catalog.test"}
    )
    assert config["spark.sql.catalog.warehouse.uri"] == "http://catalog.test"
    with session_settings(
        spark, {"spark.sql.catalog.warehouse": config["spark.sql.catalog.warehouse"]}
    ):
        table = Lake(spark, "warehouse", "/data/lake/").table("shop_bronze.orders")
    assert (table.name, table.location) == (
        "`warehouse`.`shop_bronze`.`orders`",
        "/data/lake/shop_bronze/orders",
    )


@pytest.mark.parametrize(
    ("catalog", "root", "name"),
    [("a b", "/x", "a.b"), ("c", " ", "a.b"), ("c", "/x", "../b")],
)
def test_lake_rejects_invalid_catalog_root_or_table_name(spark, catalog, root, name):
    with pytest.raises(ValueError):
        Lake(spark, catalog, root).table(name)


def test_save_writes_to_configured_checkpoint_dir(spark):
    saved = save(spark.range(5), greatest=F.max("id"))
    assert saved.totals == {"greatest": 4}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in saved.rows.inputFiles()
    )


def test_bucketing_avoids_group_by_shuffle_and_leaves_no_catalog_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "lakeweir.sources.scratch.shared_folder",
        lambda _: str(tmp_path / "odd [name] {here}"),
    )
    tables_before = spark.catalog.listTables("default")
    counts_df = (
        materialize_bucketed(
            spark.range(9).selectExpr("nullif(id % 3, 0) AS key"), "key", 4
        )
        .groupBy("key")
        .count()
    )
    assert spark.catalog.listTables("default") == tables_before
    assert_rows(counts_df, [(None, 3), (1, 3), (2, 3)])
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_rows(materialize_bucketed(spark.range(0), "id", 4).groupBy("id").count(), [])


def test_column_pruning_reduces_saved_size_estimate(spark):
    saved = save(spark.range(10).selectExpr("id", "repeat('x', 10000) AS text"))
    assert (
        saved.select("id").memory_bytes
        < 1_000
        < 100_000
        < saved.select("text").memory_bytes
    )
    assert (
        saved.select(F.col("text").alias("id")).select("id").memory_bytes
        == saved.memory_bytes
    )


def test_archiving_unordered_logs_writes_one_file_per_table_and_day(spark, tmp_path):
    logs_df = spark.range(0, 600, 1, 10).selectExpr(
        "string(id % 2) AS name", "timestamp_seconds(id % 3 * 86400) AS at"
    )
    archive_logs(logs_df, str(tmp_path), "name", "at")
    assert len(list(tmp_path.rglob("*.parquet"))) == 6


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_archive_appends_on_write_and_prunes_partitions_on_read(spark, tmp_path):
    timestamps = [at(-86_401), at(-1), at(0), at(86_400)]
    logs_df = create_literal_df(
        spark,
        [(name, timestamp) for name in ("a/b:c", "A/B:C") for timestamp in timestamps],
        "name string, at timestamp",
    )
    for _ in range(2):
        archive_logs(logs_df, str(tmp_path), "name", "at")
    requested_partitions = [
        Path("a%2Fb%3Ac/year=2025/month=12/day=31"),
        Path("a%2Fb%3Ac/year=2026/month=1/day=1"),
    ]
    for path in tmp_path.rglob("*.parquet"):
        if path.parent.relative_to(tmp_path) not in requested_partitions:
            # Corrupt files that should be pruned so that any attempt to read them fails.
            path.write_bytes(b"not parquet")

    def read_archive(name):
        return read_log_range(
            spark,
            str(tmp_path),
            name,
            logs_df.drop("name").schema,
            date(2025, 12, 31),
            date(2026, 1, 1),
        )

    assert_rows(
        read_archive("a/b:c"), [(at(-1), 2025, 12, 31), (at(0), 2026, 1, 1)] * 2
    )
    assert_rows(read_archive("absent"), [])
