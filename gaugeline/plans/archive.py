"""Queries that maintain the archive and read it by series and time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.analytics import lookups, rollups
from gaugeline.functions import time
from gaugeline.jobs.maintenance import RetentionManager, backfill, compact_write_log
from gaugeline.plans.files import BACKFILL_ARCHIVE_SQL
from gaugeline.plans.inputs import (
    FAMILY_SQL,
    READINGS_SQL,
    SUMMARY_AGGREGATES_SQL,
    archived_readings,
    series_lines,
    build_archive,
)
from gaugeline.sources.datasets import read_table
from gaugeline.sources.scratch import new_workspace

SITE_ZONE = "Australia/Adelaide"
RETENTION_CUTOFF = datetime(2025, 1, 1)
NEXT_RETENTION_CUTOFF = datetime(2025, 1, 4)
SCAN_SERIES = "mainbus"
SCAN_START = datetime(2024, 12, 30, 18, 30)
SCAN_END = datetime(2025, 1, 2, 6, 15)


def _calendar_keys_sql(zone: str) -> str:
    return f"""
        WITH {READINGS_SQL}
        SELECT seq, series, year(wall)::INT AS year, month(wall)::INT AS month,
            day(wall)::INT AS day, hour(wall)::INT AS hour, minute(wall)::INT AS minute, ts, value
        FROM (SELECT *, ts AT TIME ZONE 'UTC' AT TIME ZONE '{zone}' AS wall FROM writes)
    """


def local_calendar_keys(
    spark: SparkSession, data_dir: str, zone: str = SITE_ZONE
) -> DataFrame:
    """Derive each write's calendar keys in the site's local time zone."""
    keys = time.calendar_keys("ts", zone)
    writes = read_table(spark, data_dir, "archive_readings")
    return writes.withColumns(keys).select("seq", "series", *keys, "ts", "value")


LOCAL_CALENDAR_KEYS_SQL = _calendar_keys_sql(SITE_ZONE)


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC calendar keys used to archive each write."""
    return local_calendar_keys(spark, data_dir, "UTC")


CALENDAR_KEYS_SQL = _calendar_keys_sql("UTC")


def readings_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the write log in a date-partitioned archive and read it back in full."""
    return build_archive(spark, data_dir, new_workspace(spark, "archive")).read()


READINGS_ARCHIVE_SQL = f"""
    SELECT * EXCLUDE (seq), seq FROM ({CALENDAR_KEYS_SQL}) WHERE value IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY series, ts)
"""


def archive_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the write log by series and timestamp, keeping the latest write."""
    path = f"{new_workspace(spark, 'compact')}/archive"
    compacted = compact_write_log(read_table(spark, data_dir, "archive_readings"), path)
    return compacted.select("series", "ts", "value", "seq", "writes", "corrected")


ARCHIVE_DEDUP_SQL = f"""
    WITH {READINGS_SQL}
    SELECT series, ts, arg_max(value, seq) AS value, max(seq) AS seq, count(*) AS writes,
        count(DISTINCT value) > 1 AS corrected
    FROM writes WHERE value IS NOT NULL GROUP BY series, ts
"""


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample old readings to hourly summaries and return the raw and hourly tiers."""
    workspace = new_workspace(spark, "retention")
    retention = RetentionManager(
        build_archive(spark, data_dir, workspace), f"{workspace}/hourly"
    )
    retention.apply(RETENTION_CUTOFF)
    return retention.read_tiers()


ARCHIVE_RETENTION_SQL = f"""
    WITH {READINGS_SQL},
    tiers AS (
        SELECT if(ts < TIMESTAMP '{RETENTION_CUTOFF}', 'hourly', 'raw') AS tier, series,
            if(tier = 'raw', ts, date_trunc('hour', ts)) AS start, value
        FROM readings)
    SELECT tier, series, start AS ts, {SUMMARY_AGGREGATES_SQL} FROM tiers GROUP BY ALL
"""


def maintain_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention, backfill late uploads, reapply retention, and report archive statistics."""
    workspace = new_workspace(spark, "upkeep")
    retention = RetentionManager(build_archive(spark, data_dir, workspace))
    retention.apply(RETENTION_CUTOFF)
    backfill(
        retention.archive, series_lines(spark, data_dir), f"{workspace}/quarantine"
    )
    retention.apply(NEXT_RETENTION_CUTOFF)
    return retention.write_account(f"{workspace}/statistics")


MAINTAIN_ARCHIVE_SQL = f"""
    WITH {READINGS_SQL},
    merged AS (
        SELECT series, ts, ts < TIMESTAMP '{RETENTION_CUTOFF}'
                AND outcome IN ('confirmed', 'updated') AS refused,
            if(refused, r.value, b.value) AS value
        FROM ({BACKFILL_ARCHIVE_SQL}) b LEFT JOIN readings r USING (series, ts))
    SELECT grain, series, date_trunc(grain, ts)::TIMESTAMP AS period_start, {SUMMARY_AGGREGATES_SQL},
        count(*) FILTER (ts < TIMESTAMP '{NEXT_RETENTION_CUTOFF}') AS summarised,
        count(*) FILTER (refused) AS set_aside
    FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM merged) GROUP BY ALL
"""


def series_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one series over a time range from the stored archive, ranked by timestamp."""
    archive = build_archive(spark, data_dir, new_workspace(spark, "range-scan"))
    return lookups.with_time_rank(archive.read_range(SCAN_SERIES, SCAN_START, SCAN_END))


SERIES_RANGE_SCAN_SQL = f"""
    WITH {READINGS_SQL}
    SELECT row_number() OVER (ORDER BY ts) AS place, * FROM readings
    WHERE series = '{SCAN_SERIES}' AND ts >= '{SCAN_START}' AND ts < '{SCAN_END}'
"""

_REQUESTS = """
    requests AS (
        SELECT DISTINCT request_id, series, make_timestamp(epoch_us(from_ts)) AS from_ts,
            make_timestamp(epoch_us(to_ts)) AS to_ts
        FROM range_requests)
"""


def range_request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics over archived readings for a batch of time-range requests."""
    requests = read_table(spark, data_dir, "range_requests")
    return lookups.range_statistics(requests, archived_readings(spark, data_dir))


RANGE_REQUEST_STATS_SQL = f"""
    WITH {READINGS_SQL}, {_REQUESTS}
    SELECT request_id, q.series, count(value) AS n,
        min(value) AS min_value, max(value) AS max_value,
        avg(value) AS avg_value, arg_min(value, ts) AS opening_value,
        arg_max(value, ts) AS closing_value
    FROM requests q LEFT JOIN readings r ON r.series = q.series AND ts >= from_ts AND ts < to_ts
    GROUP BY ALL
"""


def value_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested series' latest reading as of the start of the request's range."""
    requests = read_table(spark, data_dir, "range_requests")
    return lookups.values_as_of(requests, archived_readings(spark, data_dir))


VALUE_AS_OF_SQL = f"""
    WITH {READINGS_SQL}, {_REQUESTS}
    SELECT request_id, q.series, from_ts, max(r.ts) AS ts, arg_max(value, r.ts) AS value,
        epoch_us(from_ts) - epoch_us(max(r.ts)) AS age_us
    FROM requests q LEFT JOIN readings r ON r.series = q.series AND r.ts <= from_ts
    GROUP BY request_id, q.series, from_ts
"""


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archived series with its time range, row counts and latest value."""
    return rollups.build_series_catalog(read_table(spark, data_dir, "archive_readings"))


SERIES_CATALOG_SQL = f"""
    WITH {READINGS_SQL},
    logged AS (
        SELECT series, {FAMILY_SQL} AS family, count(*) AS writes,
            count(*) - count(value) AS null_writes
        FROM writes GROUP BY ALL)
    SELECT logged.*, count(value) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
        arg_max(value, ts) AS latest_value
    FROM logged LEFT JOIN readings USING (series) GROUP BY ALL
"""
