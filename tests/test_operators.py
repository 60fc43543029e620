"""Test that skew-safe operators match their standard equivalents regardless of block boundaries."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir.operators import joins, merge
from lakeweir.operators.asof import asof_join
from lakeweir.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from lakeweir.operators.ordered import (
    sessionize,
    with_next,
    with_previous,
    with_running_max,
    with_running_sum,
)
from lakeweir.operators.projection import conform_to_schema, evaluate_once
from lakeweir.operators.quantiles import exact_median
from lakeweir.operators.ranking import sample_keys
from lakeweir.sources.scratch import create_literal_df, save
from tests.support.frames import (
    assert_rows,
    at,
    collect_as_dicts,
    get_physical_plan,
    session_settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_largest_partition_fraction(df):
    partition_sizes = [
        row["count"]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.hash("*")).alias("count"))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def sequences(spark):
    rng = random.Random(5)
    group_sizes = {"hot": 300, "pair": 2, "single": 1, None: 20}
    rows = [
        (key, position, rng.choice([None, rng.randrange(100)]))
        for key, size in group_sizes.items()
        for position in rng.sample(range(-400, 400), size)
    ]
    return create_literal_df(spark, rows, "key string, place int, value int")


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_block_partitioned_windows_match_standard_windows(sequences, width):
    window_args = (["key"], ["place"], F.floor(F.col("place") / width))
    result_df = with_next(
        with_previous(sequences, *window_args, ["place", "value"]),
        *window_args,
        ["value"],
    )
    result_df = with_running_max(
        with_running_sum(result_df, *window_args, "total", "place"),
        *window_args,
        "peak",
        "value",
    )
    window = Window.partitionBy("key").orderBy("place")
    window_exprs = [
        F.lag(F.struct("place", "value")),
        F.lead(F.struct("value")),
        F.sum("place"),
        F.max("value"),
    ]
    expected_df = sequences.select(
        "*", *[column.over(window) for column in window_exprs]
    ).toDF(*result_df.columns)
    assert_rows(result_df, collect_as_dicts(expected_df))


def test_running_sum_with_lead_shuffles_rows_once(sequences):
    result_df = with_running_sum(
        sequences,
        ["key"],
        ["place"],
        F.floor(F.col("place") / 7),
        "total",
        "place",
        ["value"],
    )
    window = Window.partitionBy("key").orderBy("place")
    window_exprs = [F.sum("place").over(window), F.lead(F.struct("value")).over(window)]
    # One exchange shuffles the input rows. The others shuffle per-block summaries to their group and back.
    assert get_physical_plan(result_df).count("Exchange") == 4
    assert_rows(
        result_df,
        collect_as_dicts(sequences.select("*", *window_exprs).toDF(*result_df.columns)),
    )


def test_sessionize_merges_sessions_across_hours_and_shuffles_rows_once(spark):
    rng = random.Random(4)
    elapsed_seconds = 0
    state = True
    rows = []
    expected = []
    for _ in range(400):
        gap = rng.choice([300] * 9 + [901, 9_000])
        state_changed = rng.random() < 0.1
        elapsed_seconds = elapsed_seconds + gap
        state = state != state_changed
        rows.append(("a", at(elapsed_seconds), state, 1))
        start, count = (
            (at(elapsed_seconds), 0)
            if not expected or state_changed or gap > 900
            else expected.pop()[2::2]
        )
        expected.append(("a", state, start, at(elapsed_seconds), count + 1))
    points_df = create_literal_df(
        spark, rows, "key string, moment timestamp, state boolean, n int"
    )
    result_df = sessionize(points_df, ["key"], "moment", "state", 900, {"n": F.sum})
    assert get_physical_plan(result_df).count("Exchange") == 2
    assert_rows(result_df, expected)


def test_early_filter_preserves_lag_across_block_boundaries(sequences):
    has_gap = F.expr("place - previous.place > 3")
    result_df = with_previous(
        sequences,
        ["key"],
        ["place"],
        F.floor(F.col("place") / 20),
        ["place"],
        where=has_gap,
    )
    lag_expr = F.lag(F.struct("place")).over(Window.partitionBy("key").orderBy("place"))
    assert_rows(
        result_df,
        collect_as_dicts(sequences.withColumn("previous", lag_expr).where(has_gap)),
    )


def test_skewed_group_is_distributed_across_partitions(spark):
    skewed_df = spark.range(40_000).selectExpr(
        "id", "IF(id >= 0, 'hot', 'cold') AS key"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        result_df = with_previous(
            skewed_df,
            ["key"],
            ["id"],
            F.expr("id div 200"),
            ["id"],
            where=F.isnotnull("previous"),
        )
        assert get_largest_partition_fraction(result_df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(spark, either_join, how):
    skewed_df = create_literal_df(
        spark,
        [("hot", 1)] * 500 + [("rare", 2), ("unknown", 3), (None, 4)],
        "key string, n int",
    )
    lookup_df = create_literal_df(
        spark,
        [("hot", "a"), ("rare", None), ("unused", "c"), (None, "d")],
        "key string, label string",
    )
    assert_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how),
        collect_as_dicts(skewed_df.join(lookup_df, "key", how)),
    )


def test_lookup_join_broadcasts_within_limit_and_salts_duplicate_rows_above_it(spark):
    duplicates_df = spark.range(20_000).selectExpr("id div 100000 AS id")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(duplicates_df, spark.range(100), ["id"])
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000", **NO_COALESCE_CONF}):
        joined_df = lookup_join(duplicates_df, spark.range(100), ["id"])
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert get_largest_partition_fraction(joined_df) < 0.25


def test_lookup_join_salts_only_hot_keys_without_materializing_large_side(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "id AS payload"
    )
    lookup_df = spark.range(-1, 5_000).selectExpr("int(id) AS key", "-id AS label")
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "-1", **NO_COALESCE_CONF}):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"])
        assert get_largest_partition_fraction(joined_df) < 0.25
        assert joined_df.where("label = -key").count() == joined_df.count() == 30_000
        materialized_dfs = [
            spark.read.parquet(path.rpartition("/")[0])
            for path in joined_df.inputFiles()
        ]
        assert not any("payload" in df.columns for df in materialized_dfs)
        assert joins._find_hot_keys(skewed_df, ["key"]).count() == 1
        assert "_salt" not in get_physical_plan(
            lookup_join(skewed_df.where("key >= 0"), lookup_df, ["key"])
        )


def test_grid_join_matches_standard_join_and_handles_skew_on_both_sides(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_CELL_SIDE", 10)
    left_df = spark.range(300).selectExpr(
        "id AS a", "CASE WHEN id % 2 = 0 THEN 0 WHEN id < 99 THEN 1 ELSE id END AS key"
    )
    right_df = spark.range(300).selectExpr(
        "id AS b", "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 200 THEN 299 ELSE id END key"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = joins.grid_join(save(left_df), right_df, "key")
        assert_rows(joined_df, collect_as_dicts(left_df.join(right_df, "key")))
        assert get_largest_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join_matches_nearest_row_regardless_of_time_gap(
    spark, either_join, direction
):
    rng = random.Random(3)
    timestamps = [at(rng.randrange(-300_000, 300_000)) for _ in range(60)] + [
        at(-2e9),
        None,
    ]
    right_rows = [
        (key, timestamp, rng.choice([None, 1, 2]))
        for key in ("a", "b", None)
        for timestamp in timestamps[::3]
    ]
    left_rows = [
        (key, timestamp) for key in ("a", "c", None) for timestamp in timestamps
    ] * 2

    def find_nearest_match(key, timestamp):
        candidates = [
            row[1:]
            for row in right_rows
            if key and timestamp and row[0] == key and row[1]
        ]
        if direction == "backward":
            return max(
                (candidate for candidate in candidates if candidate[0] <= timestamp),
                default=(None, None),
            )
        return min(
            (candidate for candidate in candidates if candidate[0] >= timestamp),
            default=(None, None),
        )

    left_df = create_literal_df(spark, left_rows, "key string, asked timestamp")
    right_df = create_literal_df(
        spark, right_rows * 2, "key string, offered timestamp, price int"
    )
    result_df = asof_join(left_df, right_df, ["key"], "asked", "offered", direction)
    assert_rows(result_df, [(*row, *find_nearest_match(*row)) for row in left_rows])


def test_exact_median(spark, either_join):
    rng, groups = random.Random(9), defaultdict(list)
    for size in (1, 2, 3, 4, 5, 50, 501):
        groups[f"spread {size}"] = [
            rng.uniform(-1e6, 1e6) * rng.random() ** 9 for _ in range(size)
        ]
        groups[f"tied {size}"] = [float(rng.randrange(-1, 3)) for _ in range(size)]
    df = create_literal_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_rows(exact_median(df, ["key"], "value"), expected)


@pytest.mark.usefixtures("either_join")
class TestRowChanges:
    SCHEMA = "`the id` int, `a.b` string, version int"

    @pytest.fixture
    def target(self, spark):
        return create_literal_df(spark, [(1, "one", 5), (2, "two", 5)], self.SCHEMA)

    @pytest.fixture
    def staged(self, spark):
        return create_literal_df(
            spark,
            [(1, "old", None), (1, None, 1), (3, "new", 1), (None, "lost", 9)] * 2,
            self.SCHEMA,
        )

    def test_upsert_overwrites_with_nulls_and_inserts_new_keys(self, target, staged):
        merged_df = merge.upsert(target, staged, ["the id"], ["version"], "outcome")
        assert_rows(
            merged_df,
            [(1, None, 1, "updated"), (2, "two", 5, "kept"), (3, "new", 1, "inserted")],
        )
        upserted_df = merged_df.drop("outcome")
        assert_rows(
            merge.upsert(upserted_df, staged, ["the id"], ["version"]),
            collect_as_dicts(upserted_df),
        )

    def test_delete_ignores_null_and_unknown_keys(self, target, staged):
        assert_rows(merge.delete_matching(target, staged, ["the id"]), [(2, "two", 5)])

    def test_update_applies_once_and_never_inserts(self, target, staged):
        updated_df = merge.update_matching(
            target, staged, ["the id"], {"version": F.col("version") + 1}
        )
        assert_rows(updated_df, [(1, "one", 6), (2, "two", 5)])

    def test_update_rejects_assignment_to_key_column(self, target, staged):
        with pytest.raises(ValueError):
            merge.update_matching(target, staged, ["the id"], {"the id": F.lit(0)})


def test_smaller_sample_is_prefix_of_larger_sample(spark):
    large_sample = collect_as_dicts(sample_keys(spark.range(40), ["id"], 100, seed=1))
    assert len(large_sample) == 40
    small_sample_df = sample_keys(spark.range(40).repartition(7), ["id"], 5, seed=1)
    assert_rows(small_sample_df, [row for row in large_sample if row["pick_no"] <= 5])
    assert "TakeOrderedAndProject" in get_physical_plan(small_sample_df)


def test_conform_to_schema_casts_reorders_and_reports_missing_columns(spark):
    df = create_literal_df(
        spark, [("7", "x", "u")], "b string, extra string, op string"
    )
    schema = StructType.fromDDL("a date, b bigint")
    assert_rows(
        conform_to_schema(df, schema, keep=["op"], fill_missing=True), [(None, 7, "u")]
    )
    with pytest.raises(ValueError, match="'a'"):
        conform_to_schema(df, schema)


def test_evaluate_once_prevents_expression_inlining_in_filters(spark):
    hashed_df = evaluate_once(spark.range(3), digest=F.sha1(F.col("id").cast("string")))
    assert (
        get_physical_plan(hashed_df.where("digest > '1' AND digest < 'f'")).count(
            "sha1("
        )
        == 1
    )
