import os

import pytest

from tagloom.operators.ordering import RANGE_SETTING
from tagloom.runtime.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing JIT compiler (C2).
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Force small tables to be partitioned into many ranges, as large tables are.
            RANGE_SETTING: "1",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Set Spark session options for the duration of one test."""
    overridden_keys = []

    def set_option(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_option
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all(data_dir)
    return str(data_dir)
