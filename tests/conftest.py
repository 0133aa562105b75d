"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from gaugeline.operators.blocks import BLOCK_ROWS_SETTING
from gaugeline.session import build_session, using_settings
from tests.awkward import write_tables
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Tests run many tiny jobs, which do not benefit from large pages or the optimising JIT.
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory, which holds one dataset per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write the small edge-case tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_blocks(spark):
    """Split groups of more than a few dozen rows into blocks, simulating a hot series at scale."""
    with using_settings(spark, {BLOCK_ROWS_SETTING: "8"}):
        yield


@pytest.fixture(params=["whole groups", "tiny blocks"])
def any_blocks(request):
    """Run a test both with and without splitting groups into blocks."""
    if request.param == "tiny blocks":
        request.getfixturevalue("tiny_blocks")


@pytest.fixture
def stored_plans(monkeypatch) -> list[tuple[str, str]]:
    """Capture the path and physical plan of every write or checkpoint during a test."""
    plans = []

    def capture_plans(cls, method: str) -> None:
        original = getattr(cls, method)

        def wrapper(self, *args, **options):
            plans.append(
                (
                    args[0] if args else method,
                    get_physical_plan(getattr(self, "_df", self)),
                )
            )
            return original(self, *args, **options)

        monkeypatch.setattr(cls, method, wrapper)

    capture_plans(DataFrameWriter, "save")
    capture_plans(DataFrameWriter, "parquet")
    capture_plans(DataFrame, "checkpoint")
    return plans
