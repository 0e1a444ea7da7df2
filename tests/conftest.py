import logging
import os
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

import pytest
from pyspark.sql import SparkSession

from rooftally.operators.joins import BROADCAST_BYTES_SETTING, SHARD_ROWS_SETTING
from rooftally.operators.quantiles import IN_MEMORY_ROWS_SETTING
from rooftally.session import build_session
from tests.support import odd_tables

# Force small test tables through the distributed code paths used for large inputs.
FORCE_DISTRIBUTED_SETTINGS = {
    BROADCAST_BYTES_SETTING: "-1",
    SHARD_ROWS_SETTING: "5",
    IN_MEMORY_ROWS_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR with the sample tables",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("rooftally-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    for key, value in FORCE_DISTRIBUTED_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in FORCE_DISTRIBUTED_SETTINGS:
            spark.conf.unset(key)


@pytest.fixture(params=["as_small", "as_huge"])
def any_size(request, spark) -> Iterator[None]:
    """Run a test against both the small-input and distributed code paths."""
    with nothing_is_small(spark) if request.param == "as_huge" else nullcontext():
        yield


@pytest.fixture(scope="session")
def sample(request) -> str:
    """Return the folder of generated sample tables."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--sample")
    )


@pytest.fixture(scope="session")
def built(tmp_path_factory) -> str:
    """Write the handcrafted edge-case tables and return their folder."""
    return odd_tables.write(tmp_path_factory.mktemp("built"), odd_tables.TABLES)


@pytest.fixture(params=["built", "built_as_huge", "sample"])
def tables(request, spark) -> Iterator[str]:
    """Parametrize a test over the test dataset folders."""
    with (
        nothing_is_small(spark) if request.param.endswith("as_huge") else nullcontext()
    ):
        yield request.getfixturevalue(request.param.removesuffix("_as_huge"))


@pytest.fixture
def reports(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, logger="rooftally")
    return caplog
