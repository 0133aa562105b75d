"""Queries that process each archived series in timestamp order."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.analytics import recurrences, sequences
from gaugeline.functions.time import HOUR
from gaugeline.plans.inputs import READINGS_SQL, archived_readings

_STEPS = f"""
    {READINGS_SQL},
    steps AS (
        SELECT *, lag(ts) OVER w AS last_ts, lag(value) OVER w AS last_value,
            lead(ts) OVER w AS next_ts, lead(value) OVER w AS next_value,
            epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap_us, row_number() OVER w AS place
        FROM readings WINDOW w AS (PARTITION BY series ORDER BY ts))
"""


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delta and per-second rate of change between consecutive readings."""
    return sequences.rate_of_change(archived_readings(spark, data_dir))


RATE_OF_CHANGE_SQL = f"""
    WITH {_STEPS}
    SELECT series, ts, value, value - last_value AS delta, gap_us AS elapsed_us,
        delta / (gap_us / 1e6) AS per_second
    FROM steps
"""


def moving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling statistics over a trailing six-hour window to each reading."""
    return sequences.moving_statistics(archived_readings(spark, data_dir), 6 * HOUR)


MOVING_STATS_SQL = f"""
    WITH {READINGS_SQL}
    SELECT *, count(*) OVER w AS n, min(value) OVER w AS min_value, max(value) OVER w AS max_value,
        avg(value) OVER w AS avg_value
    FROM readings
    WINDOW w AS (PARTITION BY series ORDER BY epoch_us(ts) RANGE 21599999999 PRECEDING)
"""


def daily_integral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time integrals of irregularly spaced readings, such as a panel's energy."""
    return sequences.daily_integral(
        archived_readings(spark, data_dir), max_hold_seconds=2 * HOUR
    )


DAILY_INTEGRAL_SQL = f"""
    WITH {_STEPS},
    holds AS (
        SELECT series, value, reading_date,
            epoch_us(least(next_ts, ts + INTERVAL 2 HOURS, (reading_date + 1)::TIMESTAMP))
                - epoch_us(greatest(ts, reading_date::TIMESTAMP)) AS us
        FROM (SELECT *, unnest([ts::DATE, ts::DATE + 1]) AS reading_date FROM steps))
    SELECT series, reading_date, sum(us) / 1e6 AS covered_seconds,
        sum(value::HUGEINT * us) / 3.6e9 AS value_hours,
        sum(value::HUGEINT * us) / sum(us) AS weighted_avg
    FROM holds WHERE us > 0 GROUP BY ALL
"""


def resample_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to an hourly grid, linearly interpolating gaps of up to six hours."""
    return sequences.resample(
        archived_readings(spark, data_dir), HOUR, max_gap_seconds=6 * HOUR
    )


RESAMPLE_INTERPOLATE_SQL = f"""
    WITH {_STEPS}
    SELECT series, ts AS grid_ts, value::DOUBLE AS value, false AS interpolated
    FROM readings WHERE ts = date_trunc('hour', ts)
    UNION ALL
    SELECT series, point,
        value + (next_value - value)::DOUBLE * (epoch_us(point) - epoch_us(ts))
            / (epoch_us(next_ts) - epoch_us(ts)),
        true
    FROM (SELECT *, date_trunc('hour', ts) + to_hours(unnest(range(1, 7))) AS point FROM steps)
    WHERE point < next_ts AND next_ts <= ts + INTERVAL 6 HOURS
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in each series relative to its median reporting interval."""
    return sequences.reporting_gaps(archived_readings(spark, data_dir))


REPORTING_GAPS_SQL = f"""
    WITH {_STEPS}
    SELECT series, last_ts AS gap_start, ts AS gap_end, gap_us,
        quantile_disc(gap_us, 0.5) OVER (PARTITION BY series) AS usual_us
    FROM steps QUALIFY gap_us > 60000000 AND 2 * gap_us > 5 * usual_us
"""


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors: runs of eight or more consecutive readings with the same value."""
    return sequences.constant_runs(archived_readings(spark, data_dir), min_length=8)


STUCK_VALUE_RUNS_SQL = f"""
    WITH {_STEPS}
    SELECT series, value, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n
    FROM (SELECT *, place - row_number() OVER (PARTITION BY series, value ORDER BY ts) AS run
          FROM steps)
    GROUP BY series, value, run HAVING n >= 8
"""


def smoothed_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each series with a smoothing factor of 0.2."""
    return recurrences.smooth_exponentially(
        archived_readings(spark, data_dir), weight=0.2
    )


def drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alarm when small, sustained deviations from a series' baseline accumulate."""
    return recurrences.drift_alarms(archived_readings(spark, data_dir))
