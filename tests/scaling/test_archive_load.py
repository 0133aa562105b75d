"""Test that the archive load aggregates and sorts only after a shuffle sized to the write log."""

import pytest

from gaugeline.operators.spread import TASK_ROWS_SETTING
from gaugeline.plans.catalog import all_queries
from gaugeline.session import using_settings
from tests.support import timestamp_at, count_shuffles
from tests.test_streaming import LandingZone


@pytest.mark.parametrize(
    "name",
    [
        "republish_archive",
        "series_range_scan",
        "readings_archive",
    ],
)
def test_shuffle_partitions_scale_with_log_size(spark, tmp_path, stored_plans, name):
    n_tasks = spark.sparkContext.defaultParallelism + 3
    landing = LandingZone(tmp_path, "archive_readings")
    landing.add(
        [(seq, "mainbus", timestamp_at(seq), seq) for seq in range(10 * n_tasks)]
    )
    with using_settings(spark, {TASK_ROWS_SETTING: "10"}):
        assert all_queries()[name](spark, landing.data_dir).count() == 10 * n_tasks
    _, load_plan = stored_plans[0]
    _, shuffle, scan_plan = load_plan.partition(f", {n_tasks}), REPARTITION_BY_NUM")
    assert shuffle and count_shuffles(load_plan) == 1 and "Aggregate" not in scan_plan
