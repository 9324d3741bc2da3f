"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from gridsentry.operators.slices import SLICE_ROWS_SETTING
from gridsentry.schemas import SENSORS
from gridsentry.session import build_session
from gridsentry.sources.store import Store
from tests.awkward import SMALL_SLICE_ROWS, generate_edge_case_tables
from tests.rows import make_df, sensor, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session in an unusual time zone to expose any time zone dependence."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        # Use small memory pages, or thousands of tiny tasks would spend their time zeroing them.
        "spark.buffer.pageSize": "1m",
    }
    return build_session("local[*]", options)


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the directory containing the sample exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_export(samples: str) -> str:
    """Return the path of an export with a dozen sensors."""
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_export(samples: str) -> str:
    """Return the path of an export with enough sensors and inspections to test model accuracy."""
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an export of skewed tables with ties, boundary cases and extreme values."""
    return write_export(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def configure(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, str], None]:
    """Return a function that sets a Spark config option for the duration of one test."""

    def set_option(name: str, value: str) -> None:
        spark.conf.set(name, value)
        request.addfinalizer(lambda: spark.conf.unset(name))

    return set_option


@pytest.fixture
def thin_slices(configure: Callable[[str, str], None]) -> None:
    """Lower the slice size so that groups of a few hundred rows are split across tasks."""
    configure(SLICE_ROWS_SETTING, SMALL_SLICE_ROWS)


@pytest.fixture(params=["small_export", "awkward_export"])
def export(request: pytest.FixtureRequest) -> str:
    """Run a test on the small export, then on the edge-case export with skewed groups split."""
    if request.param == "awkward_export":
        request.getfixturevalue("thin_slices")
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    """Return an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def registered(store: Store) -> Store:
    """Return a store with sensor ``a`` registered."""
    store.replace(SENSORS, make_df(store.spark, SENSORS, [sensor("a")]))
    return store
