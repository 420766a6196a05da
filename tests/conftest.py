"""Shared fixtures: the Spark session, sample tables and per-test data directories."""

import os
from pathlib import Path

import pytest

from marquee.session import SHORT_LIVED_JVM_SETTINGS, build_session
from tests.roughen import corrupt_inputs
from tests.support import Scenario


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session(8, SHORT_LIVED_JVM_SETTINGS | settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory) -> str:
    return corrupt_inputs(sample_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="module", params=["sample_dir", "rough_dir"])
def data_dir(request) -> str:
    """Parametrize tests over the sample tables and a corrupted copy of them."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def scenario(spark, tmp_path) -> Scenario:
    return Scenario(spark, tmp_path)
