import os
from pathlib import Path

import pandas as pd
import pytest

from tests.support import odd_tables, workers
from tests.support.brute_force import usable
from tests.support.sessions import create_local_session, setting


def pytest_addoption(parser, pluginmanager):
    parser.addoption(
        "--tables", help="check the jobs on this folder instead of the built tables"
    )
    pluginmanager.register(workers)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    return request.config.getoption("--tables") or odd_tables.write(
        tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def table(data_dir):
    return lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="session")
def cars(table) -> pd.DataFrame:
    return usable(table("cars"), "car_id", "horsepower", "mpg")


@pytest.fixture(scope="session")
def requests(table) -> pd.DataFrame:
    return table("score_requests").drop_duplicates("request_id")


@pytest.fixture(scope="session")
def samples(table) -> pd.DataFrame:
    return usable(
        table("curve_samples").drop_duplicates("sample_id"), "sample_id", "t", "reading"
    )


@pytest.fixture
def at_scale(spark):
    """Force large-data code paths by disabling auto-broadcast joins and partition coalescing."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield
