import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import tables
from waymark.session import SETTINGS
from waymark.sources.folders import Folder


def get_generated_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """The smallest generated dataset."""
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """A generated dataset with enough attractions to expose approximation error."""
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """A generated dataset with enough attractions to exercise pruning."""
    return get_generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory):
    """A dataset of 18 visits with hand-computed expected results."""
    return tables.write_tables(tmp_path_factory.mktemp("worked"), tables.WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Tables with nulls, duplicates, orphaned foreign keys, edge-case strings and hot keys."""
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def no_visits_dir(tmp_path_factory):
    """Tables with no valid visits."""
    rejected_only = tables.generate_edge_case_tables() | {
        "visits": tables.WORKED_EXAMPLE["visits"][12:]
    }
    return tables.write_tables(tmp_path_factory.mktemp("no_visits"), rejected_only)


@pytest.fixture
def workspace(spark, tmp_path):
    return Folder(spark, str(tmp_path / "workspace"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that every table is treated as large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE so that partition coalescing and splitting cannot hide skew."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
