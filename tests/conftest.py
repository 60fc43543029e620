"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory of sample datasets for each scale factor."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakeweir.operators.joins import BROADCAST_LIMIT_SETTING
from lakeweir.session import local_session
from lakeweir.sources.lake import Lake
from tests.support.frames import session_settings


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data-dir", help="the folder of sample datasets, instead of TEST_DATA_DIR"
    )
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR whose datasets the plans run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_dir}",
        "spark.log.level": "OFF",
    }
    return local_session("lakeweir-tests", config=config)


@pytest.fixture(scope="session")
def data_dir(pytestconfig: pytest.Config) -> str:
    data_root = pytestconfig.getoption("--data-dir", None) or os.environ.get(
        "TEST_DATA_DIR"
    )
    if not data_root:
        pytest.fail(
            "Set TEST_DATA_DIR or pass --data-dir: the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(data_root) / pytestconfig.getoption("--sample", "sf0.01"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, "lake", str(tmp_path / "lake"))


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test once with broadcast joins, and once with broadcasting disabled to force salted joins."""
    no_broadcast_config = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, no_broadcast_config if request.param == "salted" else {}
    ):
        yield
