"""Test that plans with equivalent SQL return the same rows in Spark and DuckDB, and that plans handle empty input."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakeweir.operators.joins import BROADCAST_LIMIT_SETTING
from lakeweir.plans import workspace
from lakeweir.plans.listing import get_all_plans, get_equivalent_sql
from tests.support import awkward
from tests.support.frames import assert_matches_sql, get_physical_plan, session_settings

PLANS = get_all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_equivalent_sql(plan)]
PLANS_WITHOUT_SOURCE_TABLES = [
    name for name in PLANS_WITH_SQL if "src_" not in get_equivalent_sql(PLANS[name])
]
# The data generation plans are excluded because they need catalog rows to define the table.
PLANS_WITH_OPTIONAL_INPUT = [
    name for name in PLANS if name not in ("generate_table", "generate_workload")
]
# These plans emit rows for every table or lifecycle event, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "snapshot_load_tables": 4,
    "snapshot_load_with_lineage": 39,
    "split_column_bounds": 24,
    "cdc_merge_effects": 2,
    "cdc_stream_progress": 3,
    "table_profile": 4,
}
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.caseSensitive": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
}


def check_plans_concurrently(check_fn, plan_names):
    """Run a check on each plan concurrently, since Spark query planning dominates runtime on small data."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check_fn, PLANS[name]) for name in plan_names}


def compare_with_sql(spark, plan, data_dir):
    result_df = plan(spark, data_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result_df),
    )
    assert_matches_sql(result_df, get_equivalent_sql(plan), data_dir)
    return result_df


@pytest.fixture(scope="module")
def on_sample_data(spark, data_dir):
    return check_plans_concurrently(
        lambda plan: compare_with_sql(spark, plan, data_dir), PLANS_WITH_SQL
    )


@pytest.fixture(scope="module")
def on_awkward_data(spark, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_datasets(edge_case_dir, seed=1)
    with session_settings(spark, NON_DEFAULT_SESSION_CONF):
        return check_plans_concurrently(
            lambda plan: compare_with_sql(spark, plan, str(edge_case_dir)).count(),
            PLANS_WITHOUT_SOURCE_TABLES,
        )


@pytest.fixture(scope="module")
def on_empty_data(spark, tmp_path_factory, data_dir):
    empty_data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(data_dir).glob("*.parquet"):
        pq.write_table(
            pq.ParquetDataset(path).schema.empty_table(), empty_data_dir / path.name
        )
    return check_plans_concurrently(
        lambda plan: len(plan(spark, str(empty_data_dir)).collect()),
        PLANS_WITH_OPTIONAL_INPUT,
    )


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_sample_data(on_sample_data, name):
    on_sample_data[name].result()


@pytest.mark.parametrize("name", PLANS_WITHOUT_SOURCE_TABLES)
def test_plan_matches_sql_on_edge_cases_with_non_default_session_conf(
    on_awkward_data, name
):
    assert on_awkward_data[name].result() > 0


@pytest.mark.parametrize("name", PLANS_WITH_OPTIONAL_INPUT)
def test_plan_handles_empty_input(on_empty_data, name):
    assert on_empty_data[name].result() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_row_history_shuffles_materialized_rows_once(spark, data_dir, monkeypatch):
    monkeypatch.setattr(workspace, "stored", lambda df, name: df)
    physical_plan = get_physical_plan(PLANS["cdc_row_history"](spark, data_dir))
    # The other three exchanges follow the partial aggregate, which reduces the data to one row per block.
    assert (
        physical_plan.count("Exchange") == 4 and physical_plan.count("partial_sum") == 1
    )


def test_sustained_alerts_shuffle_data_points_once(spark, data_dir):
    # Of the other two exchanges, an upstream one builds the data points and a downstream one shuffles per-hour sessions.
    assert (
        get_physical_plan(PLANS["sustained_alerts"](spark, data_dir)).count("Exchange")
        == 3
    )
