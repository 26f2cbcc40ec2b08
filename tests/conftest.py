import os
from pathlib import Path

import pytest

from tests import odd_tables
from tests.support import NO_BROADCAST_CONF, new_session_with_conf, write_tables
from tillflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Spread small tables over multiple tasks so that cross-partition logic is tested.
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Use a time zone with DST to catch steps that treat a local purchase time as an instant.
            "spark.sql.session.timeZone": "Europe/Stockholm",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session with broadcasting disabled, so that jobs use their large-table code paths."""
    return new_session_with_conf(spark, NO_BROADCAST_CONF)


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
