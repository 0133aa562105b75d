"""Test that cleaning drops flagged readings without joining check results to every reading."""

import pytest

from gaugeline.operators.readings import repartition_by_key_range, latest_writes
from gaugeline.operators.salting import lookup_join
from gaugeline.operators.spread import TASK_ROWS_SETTING
from gaugeline.plans.quality import CLEAN_ARCHIVE_SQL, clean_archive
from gaugeline.schemas import TABLE_SCHEMAS
from gaugeline.session import using_settings
from tests.support import assert_matches_sql, assert_same_rows, timestamp_at, make_df


def test_cleaning_avoids_left_join_on_all_readings(spark, awkward_dir, stored_plans):
    assert_matches_sql(
        clean_archive(spark, awkward_dir), CLEAN_ARCHIVE_SQL, awkward_dir
    )
    plan_lines = [line for _, plan in stored_plans for line in plan.splitlines()]
    assert not [line for line in plan_lines if "LeftOuter" in line and " ts#" in line]


def test_hot_key_is_deduplicated_before_repartitioning(spark):
    rows = [(seq, "a", timestamp_at(), seq) for seq in range(100)] + [
        (100, "b", timestamp_at(), 1)
    ]
    with using_settings(spark, {TASK_ROWS_SETTING: "20"}):
        repartitioned_df = repartition_by_key_range(
            make_df(spark, rows, TABLE_SCHEMAS["archive_readings"])
        )
    assert repartitioned_df.count() == 2
    assert_same_rows(
        latest_writes(repartitioned_df),
        [("a", timestamp_at(), 99, 99), ("b", timestamp_at(), 1, 100)],
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_lookup_join_result_is_independent_of_broadcast_threshold(
    spark, monkeypatch, limit
):
    monkeypatch.setattr("gaugeline.operators.salting._BROADCAST_ROWS", limit)
    df = spark.range(6).selectExpr("id % 3 AS key", "id")
    result = lookup_join(df, spark.range(2).toDF("key"), ["key"], "id")
    assert_same_rows(result, [(0, 0), (1, 1), (0, 3), (1, 4)])
