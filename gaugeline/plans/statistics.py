"""Queries for dashboards: statistics and distributions of the archive."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.analytics import distributions, rollups, sketches
from gaugeline.functions.time import HOUR
from gaugeline.jobs.maintenance import write_statistics
from gaugeline.operators.spread import enough_tasks
from gaugeline.plans.inputs import (
    FAMILY_SQL,
    READINGS_SQL,
    SUMMARY_AGGREGATES_SQL,
    archived_readings,
)
from gaugeline.sources.datasets import read_table
from gaugeline.sources.scratch import new_workspace, materialize_parquet


def batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-series statistics at each calendar grain, from minute to year."""
    path = f"{new_workspace(spark, 'statistics')}/statistics"
    return write_statistics(archived_readings(spark, data_dir), path)


BATCH_STATS_SQL = f"""
    WITH {READINGS_SQL}
    SELECT grain, series, date_trunc(grain, ts)::TIMESTAMP AS period_start, {SUMMARY_AGGREGATES_SQL},
        avg(value) AS avg_value
    FROM (SELECT *, unnest(['minute', 'hour', 'day', 'month', 'year']) AS grain FROM readings)
    GROUP BY ALL
"""


def dashboard_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics over the deduplicated union of archived and live readings."""
    return rollups.combined_daily_statistics(
        read_table(spark, data_dir, "archive_readings"),
        read_table(spark, data_dir, "live_readings"),
    )


DASHBOARD_DAILY_STATS_SQL = """
    WITH survivors AS (
        SELECT * FROM (
            SELECT seq, series, ts, value, false AS live FROM archive_readings
            UNION ALL SELECT seq, series, ts, value, true FROM live_readings)
        WHERE series IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY series, ts ORDER BY live DESC, seq DESC) = 1)
    SELECT series, make_timestamp(epoch_us(ts))::DATE AS reading_date, count(*) AS n,
        min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
        count(*) FILTER (live) AS live_n
    FROM survivors GROUP BY ALL
"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to its first, last, min and max readings per six-hour bucket."""
    return rollups.downsample(archived_readings(spark, data_dir), 6 * HOUR)


CHART_DOWNSAMPLE_SQL = f"""
    WITH {READINGS_SQL}
    SELECT series, time_bucket(INTERVAL 6 HOURS, ts) AS bucket_start, ts, value FROM readings
    QUALIFY 1 IN (
        row_number() OVER (PARTITION BY series, bucket_start ORDER BY ts),
        row_number() OVER (PARTITION BY series, bucket_start ORDER BY ts DESC),
        row_number() OVER (PARTITION BY series, bucket_start ORDER BY value, ts),
        row_number() OVER (PARTITION BY series, bucket_start ORDER BY value DESC, ts))
"""


def family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily statistics at the series, family and fleet levels."""
    return rollups.family_rollup(archived_readings(spark, data_dir))


FAMILY_ROLLUP_SQL = f"""
    WITH {READINGS_SQL},
    scoped AS (
        SELECT *, unnest(['series', 'family', 'fleet']) AS scope,
            unnest([series, {FAMILY_SQL}, 'all']) AS member
        FROM readings)
    SELECT scope, member, ts::DATE AS reading_date, count(DISTINCT series) AS series_count,
        count(*) AS n, sum(value)::BIGINT AS sum_value, min(value) AS min_value,
        max(value) AS max_value, avg(value) AS avg_value
    FROM scoped GROUP BY ALL
"""


def top_series_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series per day by value range (max - min)."""
    return rollups.top_series_by_range(archived_readings(spark, data_dir), top=10)


TOP_SERIES_BY_DAY_SQL = f"""
    WITH {READINGS_SQL},
    days AS (
        SELECT series, ts::DATE AS reading_date, max(value) AS max_value, min(value) AS min_value,
            max(value) - min(value) AS swing
        FROM readings GROUP BY ALL)
    SELECT reading_date,
        (row_number() OVER (PARTITION BY reading_date ORDER BY swing DESC, series))::INT AS place,
        series, swing, max_value, min_value
    FROM days QUALIFY place <= 10
"""


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each series by hour of day."""
    return rollups.hour_of_day_profile(archived_readings(spark, data_dir))


HOUR_OF_DAY_PROFILE_SQL = f"""
    WITH {READINGS_SQL}
    SELECT series, hour(ts)::INT AS hour_of_day, count(*) AS n, count(DISTINCT ts::DATE) AS dates,
        avg(value) AS avg_value, stddev_samp(value) AS stddev_value
    FROM readings GROUP BY ALL
"""


def daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles for each series."""
    return distributions.daily_percentiles(
        archived_readings(spark, data_dir), [5, 50, 95, 99]
    )


DAILY_PERCENTILES_SQL = f"""
    WITH {READINGS_SQL},
    days AS (
        SELECT series, ts::DATE AS reading_date, count(*) AS n, list_sort(list(value)) AS v
        FROM readings GROUP BY ALL)
    SELECT series, reading_date, n, v[(5 * n + 99) // 100] AS p05, v[(50 * n + 99) // 100] AS p50,
        v[(95 * n + 99) // 100] AS p95, v[(99 * n + 99) // 100] AS p99
    FROM days
"""


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each family's values with a bin width of 10."""
    return distributions.family_histograms(
        archived_readings(spark, data_dir), bin_width=10
    )


VALUE_HISTOGRAM_SQL = f"""
    WITH {READINGS_SQL},
    bins AS (
        SELECT {FAMILY_SQL} AS family, value - (value % 10 + 10) % 10 AS bin_start, count(*) AS n
        FROM readings GROUP BY ALL)
    SELECT *, sum(n) OVER (PARTITION BY family ORDER BY bin_start)
        / sum(n) OVER (PARTITION BY family) AS cumulative_share
    FROM bins
"""


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and error codes using median absolute deviation per series and hour of day."""
    with enough_tasks(read_table(spark, data_dir, "archive_readings")):
        return materialize_parquet(
            distributions.robust_outliers(archived_readings(spark, data_dir))
        )


ROBUST_OUTLIERS_SQL = f"""
    WITH {READINGS_SQL},
    centred AS (
        SELECT *, quantile_disc(value, 0.5) OVER (PARTITION BY series, hour(ts)) AS median_value
        FROM readings QUALIFY count(*) OVER (PARTITION BY series, hour(ts)) >= 10)
    SELECT *, quantile_disc(abs(value - median_value), 0.5)
        OVER (PARTITION BY series, hour(ts)) AS mad
    FROM centred QUALIFY abs(value - median_value) > 6 * greatest(mad, 1)
"""


def peer_underperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a sensor's average was less than half of its family's median."""
    return distributions.underperforming_days(archived_readings(spark, data_dir))


PEER_UNDERPERFORMANCE_SQL = f"""
    WITH {READINGS_SQL},
    days AS (
        SELECT series, {FAMILY_SQL} AS family, ts::DATE AS reading_date,
            sum(value) / count(*) AS avg_value
        FROM readings GROUP BY ALL)
    SELECT *, count(*) OVER siblings AS members,
        quantile_disc(avg_value, 0.5) OVER siblings AS family_median
    FROM days WINDOW siblings AS (PARTITION BY family, reading_date)
    QUALIFY members >= 3 AND family_median > 0 AND avg_value < family_median / 2
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value percentiles of each family over the entire write log."""
    writes = read_table(spark, data_dir, "archive_readings")
    return sketches.family_quantiles(writes, [1, 25, 50, 75, 99])


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct sensors reported in each hour, day and month."""
    return sketches.active_series(read_table(spark, data_dir, "archive_readings"))


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: series that account for at least 0.5% of all writes."""
    return sketches.heavy_hitter_series(
        read_table(spark, data_dir, "archive_readings"), min_share=0.005
    )
