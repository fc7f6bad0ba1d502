"""Shared Spark session and data directory fixtures."""

import logging
import os
from pathlib import Path

import pytest

from opslake.defaults import NOW_CONFIG_KEY, SAMPLE_EXPORT_TIME
from opslake.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        NOW_CONFIG_KEY: SAMPLE_EXPORT_TIME.isoformat(),
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "50",
        # This zone has a DST gap on 2025-03-09, which exposes any session time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    logging.getLogger("py4j").setLevel(logging.CRITICAL)
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so that small shuffles use all partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def usual_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def scrambled_data(usual_data, tmp_path_factory):
    return datasets.write_fuzzed_exports(
        usual_data, tmp_path_factory.mktemp("scrambled"), seed=7
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return datasets.write_empty_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["usual_data", "scrambled_data", "empty_data"])
def any_data(request, spark):
    return request.getfixturevalue(request.param)
