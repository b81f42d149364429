"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptrail import scratch, settings
from shoptrail.sources.files import Folder
from shoptrail.sources.parquet import ParquetStore
from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset so that code relying on the session time zone fails.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def own_working_folders() -> Iterator[None]:
    with scratch.cleaned_up():
        yield


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    with settings.overridden(spark, awkward.TINY_TASK_CONF):
        yield


@pytest.fixture(scope="session")
def small_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return builders.write_data_dir(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return builders.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium_shop", "awkward_shop"])
def shop(request) -> str:
    """Parametrize a test over realistic data and edge-case data with forced hot-key splitting."""
    if request.param == "awkward_shop":
        request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> ParquetStore:
    return ParquetStore(spark, str(tmp_path / "store"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))
