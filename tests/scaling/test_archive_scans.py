"""Test that rows per scan task in the archive load stay bounded as the write log grows."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from gaugeline.operators.spread import TASK_ROWS_SETTING
from gaugeline.plans.catalog import all_queries
from gaugeline.session import using_settings
from tests.support import assert_same_rows, timestamp_at
from tests.test_streaming import LandingZone

ROWS_PER_TASK = 10


@pytest.fixture
def largest_scans(spark, monkeypatch) -> list[int]:
    """Record the row count of the log's largest scan partition for each table written from it."""
    max_row_counts = []

    def patch_writer(method: str) -> None:
        original = getattr(DataFrameWriter, method)

        def spy(self, *args, **options):
            if log_files := [
                path for path in self._df.inputFiles() if "archive_readings" in path
            ]:
                partition_sizes = (
                    spark.read.parquet(*log_files).groupBy(spark_partition_id()).count()
                )
                max_row_counts.append(partition_sizes.agg(F.max("count")).first()[0])
            return original(self, *args, **options)

        monkeypatch.setattr(DataFrameWriter, method, spy)

    patch_writer("save")
    patch_writer("parquet")
    return max_row_counts


@pytest.mark.parametrize(
    "name", ["series_range_scan", "readings_archive", "clean_archive"]
)
def test_large_log_is_scanned_in_bounded_partitions(
    spark, tmp_path, largest_scans, name
):
    n_rows = 3 * spark.sparkContext.defaultParallelism * ROWS_PER_TASK
    writes = [(seq, "mainbus", timestamp_at(seq), seq) for seq in range(n_rows)]
    landing = LandingZone(tmp_path, "archive_readings")
    for start in range(0, n_rows, ROWS_PER_TASK):
        landing.add(writes[start : start + ROWS_PER_TASK])
    with using_settings(spark, {TASK_ROWS_SETTING: str(ROWS_PER_TASK)}):
        result = all_queries()[name](spark, landing.data_dir)
    assert_same_rows(
        result.select("series", "ts", "value"), [write[1:] for write in writes]
    )
    assert largest_scans == [ROWS_PER_TASK]
