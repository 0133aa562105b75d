"""Test that hourly rollup micro-batch cost scales with the affected data, not the table size."""

from gaugeline.operators.sieve import prefilter_by_bitmap, anti_join_readings
from gaugeline.schemas import READING_SCHEMA
from gaugeline.streaming import upserts
from gaugeline.streaming.job import StreamJob, RunMode
from tests.support import assert_same_rows, timestamp_at, make_df, count_shuffles
from tests.test_streaming import LandingZone, adapt_feed_setup


def test_late_writes_refresh_only_affected_hours_in_one_shuffle(
    spark, tmp_path, stored_plans
):
    landing = LandingZone(tmp_path, "archive_readings")
    landing.add(
        [(seq, "ab"[seq % 2], timestamp_at(hours=seq // 2), 5) for seq in range(20)]
    )
    landing.add([(20, "a", timestamp_at(), 1), (21, "b", timestamp_at(60, hours=9), 7)])
    job = StreamJob(spark, str(tmp_path / "home"))
    adapt_feed_setup(upserts.hourly_rollup)(job, landing)
    job.run(RunMode.END)
    assert_same_rows(
        upserts.hourly_table(job).read_last().drop("batch", "day"),
        [
            ("a", timestamp_at(), 1, 1, 1, 1, 1),
            ("b", timestamp_at(hours=9), 7, 5, 12, 2, 0),
        ],
    )
    shuffle_counts = [
        count_shuffles(plan.partition("BroadcastExchange")[0])
        for _, plan in stored_plans
    ]
    assert shuffle_counts == [1] * 4


def test_bitmap_prefilter_keeps_whole_hours_and_anti_join_is_exact(spark):
    timestamps = [
        timestamp_at(second, days=day) for day in (-30000, 0, 1) for second in (0, 1)
    ]
    rows = [(series, ts, 1) for series in "abc" for ts in timestamps]
    readings_df = make_df(spark, rows, READING_SCHEMA)
    keys_df = make_df(spark, [rows[0], rows[8]], READING_SCHEMA)
    assert_same_rows(prefilter_by_bitmap(readings_df, keys_df), rows[0:2] + rows[8:10])
    assert_same_rows(anti_join_readings(readings_df, keys_df), rows[1:8] + rows[9:])
