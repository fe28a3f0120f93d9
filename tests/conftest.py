import os
import time

import pytest

from footfall.session import build_session
from footfall.storage.warehouse import Warehouse
from tests import odd_dump
from tests.support import NOW

# PySpark returns timestamps in the local time zone, and the tests compare them as UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The suite's many small queries run faster without the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("footfall-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), clock=lambda: NOW)


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the dump {name}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a dataset of about 10,000 events."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Path to a dataset large enough for model evaluation."""
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a small dataset of edge cases."""
    return odd_dump.write(tmp_path_factory.mktemp("odd dump"), odd_dump.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset of empty tables."""
    return odd_dump.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_dump.tables(), [])
    )
