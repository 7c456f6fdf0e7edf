"""Spark session and data fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from barloom.session import start_session
from barloom.settings import SEGMENT_ROWS_SETTING
from tests import odd_market
from tests.support import write_tables

TINY_SEGMENT_ROWS = 64


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        # Compilation dominates on tiny tables, so using only the C1 JIT compiler is faster.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def split_spark(spark):
    """Return a session that exercises the large-scale code paths on small data.

    Series are split into tiny segments, and automatic broadcast joins are disabled. The session
    time zone has DST transitions that skip midnight, which must not affect results.
    """
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, TINY_SEGMENT_ROWS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(params=["whole", "split"])
def any_spark(request):
    """Run a test once with unsegmented series and once with segmented series."""
    return request.getfixturevalue(
        "spark" if request.param == "whole" else "split_spark"
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    return odd_market.make_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)
