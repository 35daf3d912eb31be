import os
from pathlib import Path

import pytest

from shoptide.operators.skew import MIN_BUSY_ROWS_SETTING
from shoptide.session import build_session
from tests.odd_shop import generate_edge_case_tables
from tests.support import LandingZone, write_tables


@pytest.fixture(scope="session")
def spark():
    """A session that splits even tiny keys for skew, set to non-UTC to catch time zone bugs."""
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            MIN_BUSY_ROWS_SETTING: "1",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        message = (
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
        pytest.fail(message, pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_shop():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd_shop"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "landing")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
