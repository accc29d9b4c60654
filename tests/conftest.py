"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import odd_tables
from tests.helpers import session_setting
from topicloom.session import create_local_session


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to catch jobs that shift timezone-naive timestamps.
    session = create_local_session(
        4, settings={"spark.sql.session.timeZone": "Pacific/Auckland"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _generated_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir():
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["tiny", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def each_join_strategy(request):
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
