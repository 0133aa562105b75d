"""Queries for patterns in the archive: trends, seasonality, level shifts and correlated sensors."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.analytics import peers
from gaugeline.models import seasons, trends
from gaugeline.plans.inputs import (
    FAMILY_SQL,
    READINGS_SQL,
    REPORTING_DAYS,
    archived_readings,
)

_HOURLY = f"""
    {READINGS_SQL},
    hourly AS (
        SELECT series, {FAMILY_SQL} AS family, date_trunc('hour', ts) AS hour,
            sum(value) / count(*) AS mean
        FROM readings GROUP BY ALL)
"""
_PEARSON = "if(min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean), corr(a.mean, b.mean), NULL)"


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to each series to detect drift or degradation."""
    return trends.fit_ols_trends(archived_readings(spark, data_dir), *REPORTING_DAYS)


LINEAR_TREND_SQL = f"""
    WITH {READINGS_SQL},
    points AS (
        SELECT series, value, (epoch_us(ts) - epoch_us(DATE '{REPORTING_DAYS[0]}')) / 864e8 AS x
        FROM readings WHERE ts::DATE BETWEEN '{REPORTING_DAYS[0]}' AND '{REPORTING_DAYS[1]}')
    SELECT series, count(*) AS n, regr_slope(value, x) AS slope_per_day,
        regr_intercept(value, x) AS intercept,
        if(min(value) < max(value), regr_r2(value, x), NULL) AS r_squared
    FROM points GROUP BY ALL HAVING n >= 2
"""


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-absolute-deviations line per series, robust to outliers such as error codes."""
    return trends.fit_lad_trends(archived_readings(spark, data_dir), *REPORTING_DAYS)


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into constant-level segments."""
    return trends.segment_by_level(archived_readings(spark, data_dir))


def dominant_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periodic series and estimate their dominant period in hours."""
    return seasons.dominant_periods(archived_readings(spark, data_dir))


DOMINANT_PERIOD_SQL = f"""
    WITH {_HOURLY},
    lags AS (
        SELECT a.series, k, {_PEARSON} AS r
        FROM (SELECT *, unnest(range(1, 50)) AS k FROM hourly) a
        JOIN hourly b ON b.series = a.series AND b.hour = a.hour + to_hours(k)
        GROUP BY ALL HAVING count(*) >= 48),
    peaks AS (
        SELECT p.* FROM lags p
        JOIN lags a ON a.series = p.series AND a.k = p.k - 1
        JOIN lags b ON b.series = p.series AND b.k = p.k + 1
        WHERE p.r >= 0.5 AND p.r > a.r AND p.r >= b.r
            AND EXISTS (FROM lags t WHERE t.series = p.series AND t.k < p.k AND t.r < 0))
    SELECT series, min(k)::INT AS period_hours, arg_min(r, k) AS strength
    FROM (SELECT DISTINCT series FROM readings) LEFT JOIN peaks USING (series) GROUP BY ALL
"""


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series' hourly averages into trend, daily seasonality and residual."""
    return seasons.decompose(archived_readings(spark, data_dir))


SEASONAL_DECOMPOSITION_SQL = f"""
    WITH {READINGS_SQL},
    hours AS (
        SELECT series, date_trunc('hour', ts) AS hour_start, avg(value) AS avg_value
        FROM readings GROUP BY ALL),
    neighbours AS (
        SELECT a.*, b.avg_value AS other,
            if(abs(epoch(a.hour_start) - epoch(b.hour_start)) = 43200, 1, 2) AS weight
        FROM hours a JOIN hours b ON a.series = b.series
            AND abs(epoch(a.hour_start) - epoch(b.hour_start)) <= 43200),
    trends AS (
        SELECT series, hour_start, hour(hour_start) AS hour, avg_value,
            sum(weight * other) / sum(weight) AS trend
        FROM neighbours GROUP BY ALL),
    cycles AS (
        SELECT series, hour,
            avg(avg_value - trend) - avg(avg(avg_value - trend)) OVER (PARTITION BY series)
                AS seasonal
        FROM trends GROUP BY series, hour)
    SELECT series, hour_start, avg_value, trend, seasonal, avg_value - trend - seasonal AS residual
    FROM trends JOIN cycles USING (series, hour)
"""


def peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between sensors in the same family."""
    return peers.peer_correlations(archived_readings(spark, data_dir))


PEER_CORRELATION_SQL = f"""
    WITH {_HOURLY}
    SELECT family, a.series AS series_a, b.series AS series_b, count(*) AS shared_hours,
        {_PEARSON} AS correlation
    FROM hourly a JOIN hourly b USING (family, hour)
    WHERE a.series < b.series GROUP BY ALL HAVING shared_hours >= 48
"""


def correlated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into connected components, linking pairs that are highly correlated."""
    return peers.correlated_groups(archived_readings(spark, data_dir))


CORRELATED_GROUPS_SQL = f"""
    WITH RECURSIVE
    links AS MATERIALIZED (
        SELECT unnest([series_a, series_b]) AS a, unnest([series_b, series_a]) AS b
        FROM ({PEER_CORRELATION_SQL}) WHERE correlation >= 0.8),
    reach(series, other) AS (
        SELECT DISTINCT series, series FROM archive_readings WHERE value IS NOT NULL
        UNION
        SELECT series, b FROM reach JOIN links ON a = other)
    SELECT series, min(other) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL
"""
