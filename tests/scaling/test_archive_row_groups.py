"""Test that a large row group in the write log is split across tasks before a wide shuffle."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from gaugeline.operators import readings
from gaugeline.operators.spread import TASK_ROWS_SETTING, in_small_scans
from gaugeline.plans.catalog import all_queries
from gaugeline.session import using_settings
from gaugeline.sources import files
from tests.support import assert_same_rows, timestamp_at
from tests.test_streaming import LandingZone

ROWS_PER_TASK = 10
# Minimum partition count at which Spark buffers a task's shuffle output.
WIDE = 201


@pytest.fixture
def small_tasks(spark):
    with using_settings(spark, {TASK_ROWS_SETTING: str(ROWS_PER_TASK)}):
        yield


@pytest.fixture
def largest_feeds(monkeypatch) -> list[int]:
    """Record the row count of the largest input partition for each range shuffle of the log."""
    max_row_counts, original = [], readings.in_ranges

    def spy(df, *args):
        partition_sizes = df.groupBy(spark_partition_id()).count()
        max_row_counts.append(partition_sizes.agg(F.max("count")).first()[0])
        return original(df, *args)

    monkeypatch.setattr(readings, "in_ranges", spy)
    return max_row_counts


@pytest.mark.parametrize("name", ["readings_archive", "clean_archive"])
def test_single_row_group_is_split_across_tasks(
    spark, tmp_path, small_tasks, largest_feeds, name
):
    writes = [
        (seq, "mainbus", timestamp_at(seq // 2), seq)
        for seq in range(WIDE * ROWS_PER_TASK)
    ]
    landing = LandingZone(tmp_path, "archive_readings")
    landing.add(writes)
    result = all_queries()[name](spark, landing.data_dir)
    assert_same_rows(
        result.select("series", "ts", "value"), [write[1:] for write in writes[1::2]]
    )
    assert largest_feeds == [ROWS_PER_TASK]


def test_temporary_copy_is_deleted_on_context_exit(spark, small_tasks):
    df = spark.range(WIDE * ROWS_PER_TASK, numPartitions=1)
    with in_small_scans(df) as (temp_df, _):
        assert_same_rows(temp_df, df)
        temp_files = temp_df.inputFiles()
    assert len(temp_files) == WIDE and not any(
        files.exists(spark, path) for path in temp_files
    )


@pytest.mark.parametrize(
    ("needed", "partitions"), [(0, 1), (WIDE - 1, 1), (WIDE, WIDE)]
)
def test_skips_copy_for_small_shuffles_or_small_input_partitions(
    spark, small_tasks, needed, partitions
):
    df = spark.range(needed * ROWS_PER_TASK, numPartitions=partitions)
    with in_small_scans(df) as (result, n_tasks):
        assert result is df and n_tasks == needed
