from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marginbook.functions.joins import HOT_KEY_SETTING
from marginbook.functions.sizing import BROADCAST_SETTING
from marginbook.session import get_spark_session
from tests.tables import generate_edge_case_tables, write_tables

# These settings make a few hundred rows exercise the same code paths as billions of rows on a cluster.
LARGE_DATA_SETTINGS = {
    HOT_KEY_SETTING: "8",
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_spark_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Return a session that forces salting, shuffle joins and range splitting, in a time zone far from UTC."""
    session = spark.newSession()
    for name, value in {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_tables(), [])
    )


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
