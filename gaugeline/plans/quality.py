"""Data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.analytics import quality
from gaugeline.jobs.cleaning import clean_readings
from gaugeline.operators.readings import repartition_by_key_range, latest_writes
from gaugeline.operators.spread import in_small_scans
from gaugeline.plans.inputs import (
    FAMILY_SQL,
    READINGS_SQL,
    REPORTING_DAYS,
    SLOTS_SQL,
    archived_readings,
)
from gaugeline.sources.archive import Archive
from gaugeline.sources.datasets import read_table
from gaugeline.sources.scratch import new_workspace


def series_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's uptime over the reporting period, based on its median interval."""
    return quality.availability(archived_readings(spark, data_dir), *REPORTING_DAYS)


SERIES_AVAILABILITY_SQL = f"""
    WITH {READINGS_SQL},
    times AS (
        SELECT series, epoch_us(ts) AS us, epoch_us(DATE '{REPORTING_DAYS[0]}') AS opens,
            epoch_us(DATE '{REPORTING_DAYS[1]}' + 1) AS closes
        FROM readings WHERE us >= opens AND us < closes),
    sensors AS (
        SELECT series, closes - opens AS period_us,
            if(count(*) >= 10, quantile_disc(gap, 0.5), NULL) AS own_us,
            list(gap) || [min(us) - opens, closes - max(us)] AS gaps
        FROM (SELECT *, us - lag(us) OVER (PARTITION BY series ORDER BY us) AS gap FROM times)
        GROUP BY series, opens, closes),
    intervals AS (
        SELECT *, coalesce(own_us, quantile_disc(own_us, 0.5) OVER (PARTITION BY {FAMILY_SQL}),
                           quantile_disc(own_us, 0.5) OVER (), period_us) AS usual_us
        FROM sensors),
    silences AS (SELECT *, unnest(gaps) - 5 * usual_us // 2 AS excess FROM intervals)
    SELECT series, usual_us, count(*) FILTER (excess > 0) AS outages,
        sum(greatest(excess, 0))::BIGINT AS down_us, 1 - down_us / period_us AS availability
    FROM silences GROUP BY series, usual_us, period_us
"""


def error_code_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect values that are error codes rather than measurements and count their occurrences."""
    return quality.detect_error_codes(archived_readings(spark, data_dir))


ERROR_CODE_CENSUS_SQL = f"""
    WITH {READINGS_SQL},
    strays AS (
        SELECT *, quantile_disc(value, [0.1, 0.5, 0.9]) OVER (PARTITION BY series) AS bulk
        FROM readings QUALIFY abs(value - bulk[2]) > 10 * (bulk[3] - bulk[1] + 1))
    SELECT value, count(*) AS n, count(DISTINCT series) AS series_count,
        count(DISTINCT {FAMILY_SQL}) AS families
    FROM strays GROUP BY value HAVING families >= 2
"""


def clock_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or implausible timestamps in live readings to avoid dropping those rows."""
    return quality.repair_timestamps(read_table(spark, data_dir, "live_readings"))


CLOCK_REPAIRS_SQL = f"""
    WITH {SLOTS_SQL},
    lags AS (
        SELECT *, epoch_us(arrived_at) - epoch_us(ts) AS us,
            if(abs(us) <= 30 * 86400000000, us, NULL) AS believable_us
        FROM feed WHERE series IS NOT NULL)
    SELECT seq, series, ts, value, arrived_at - to_microseconds(
        coalesce(quantile_disc(believable_us, 0.5) OVER (PARTITION BY series), 0)) AS repaired_ts
    FROM lags QUALIFY believable_us IS NULL AND value IS NOT NULL
"""


def series_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate series whose names differ only in case or surrounding spaces."""
    return quality.find_name_variants(read_table(spark, data_dir, "archive_readings"))


SERIES_NAME_VARIANTS_SQL = """
    SELECT *, first(series) OVER w AS usual_series, first(writes) OVER w AS usual_writes
    FROM (SELECT series, count(*) AS writes FROM archive_readings GROUP BY series)
    WINDOW w AS (PARTITION BY lower(trim(series, ' ')) ORDER BY writes DESC, series)
    QUALIFY series != usual_series
"""


def clean_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into valid readings and quarantined readings labeled with a reason."""
    workspace = new_workspace(spark, "cleaning")
    valid_archive = Archive(spark, f"{workspace}/clean")
    writes = read_table(spark, data_dir, "archive_readings")
    with in_small_scans(writes) as (write_log, num_tasks):
        readings = latest_writes(repartition_by_key_range(write_log, num_tasks))
        quarantined = clean_readings(readings, valid_archive, f"{workspace}/held")
    return (
        valid_archive.read()
        .selectExpr("series", "ts", "value", "'good' AS quality")
        .union(quarantined)
    )


CLEAN_ARCHIVE_SQL = f"""
    WITH {READINGS_SQL},
    clocked AS (
        SELECT *, 10 * count(DISTINCT series) OVER (PARTITION BY ts::DATE)
            < count(DISTINCT series) OVER () AS bad
        FROM readings),
    strays AS (
        SELECT *, quantile_disc(value, [0.1, 0.5, 0.9]) OVER (PARTITION BY series) AS bulk
        FROM clocked WHERE NOT bad QUALIFY abs(value - bulk[2]) > 10 * (bulk[3] - bulk[1] + 1)),
    codes AS (SELECT value FROM strays GROUP BY value HAVING count(DISTINCT {FAMILY_SQL}) >= 2),
    coded AS (SELECT series, ts, value, value IN (FROM codes) AS bad FROM clocked WHERE NOT bad),
    runs AS (
        SELECT series, ts, value, row_number() OVER (PARTITION BY series ORDER BY ts)
            - row_number() OVER (PARTITION BY series, value ORDER BY ts) AS run
        FROM coded WHERE NOT bad),
    frozen AS (
        SELECT series, ts, value, value != 0 AND count(*) OVER own >= 8 AND ts > min(ts) OVER own
            AS bad
        FROM runs WINDOW own AS (PARTITION BY series, value, run)),
    distances AS (
        SELECT series, ts, value,
            abs(value - quantile_disc(value, 0.5) OVER (PARTITION BY series, hour(ts))) AS distance
        FROM frozen WHERE NOT bad)
    SELECT series, ts, value, 'broken_clock' AS quality FROM clocked WHERE bad
    UNION ALL SELECT series, ts, value, 'error_code' FROM coded WHERE bad
    UNION ALL SELECT series, ts, value, 'stuck' FROM frozen WHERE bad
    UNION ALL (
        SELECT series, ts, value,
            if(count(*) OVER alike >= 10
                AND distance > 6 * greatest(quantile_disc(distance, 0.5) OVER alike, 1),
                'outlier', 'good')
        FROM distances WINDOW alike AS (PARTITION BY series, hour(ts)))
"""
