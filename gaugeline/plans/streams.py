"""Streaming queries over the live feed and write log. Each runs until its input is exhausted."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeline.plans.inputs import (
    FAMILY_SQL,
    READINGS_SQL,
    SLOTS_SQL,
    SUMMARY_AGGREGATES_SQL,
    files_per_batch,
    create_bounded_job,
)
from gaugeline.sources.datasets import read_table, stream_table
from gaugeline.streaming import anomalies, ingest, upserts, windows
from gaugeline.streaming.job import Reader, StreamJob, RunMode


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    set_up: Callable[[StreamJob, DataFrame], Reader],
    table: str = "live_readings",
    in_any_order: bool = False,
) -> DataFrame:
    job = create_bounded_job(spark, table)
    max_files_per_trigger = files_per_batch(spark) if in_any_order else None
    read_output = set_up(
        job, stream_table(spark, data_dir, table, max_files_per_trigger)
    )
    job.run(RunMode.END)
    return read_output()


def stream_slot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live feed by series and event-time slot, subject to a lateness threshold."""
    return _run_stream_job(spark, data_dir, windows.slot_summaries)


STREAM_SLOT_SUMMARY_SQL = f"WITH {SLOTS_SQL} SELECT series, slot, {SUMMARY_AGGREGATES_SQL} FROM timely GROUP BY ALL"


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live feed, dropping resent readings but keeping corrections."""
    return _run_stream_job(spark, data_dir, ingest.drop_resent)


STREAM_DEDUP_READINGS_SQL = f"""
    WITH {SLOTS_SQL}
    SELECT series, ts, value, seq, arrived_at FROM dated
    WHERE abs(epoch_us(ts) - epoch_us(arrived_at)) <= 600000000
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY arrived_at, seq) = 1
"""


def stream_series_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a dashboard tile per series with its latest value and cumulative statistics."""
    return _run_stream_job(spark, data_dir, upserts.series_tiles, in_any_order=True)


STREAM_SERIES_TILES_SQL = f"""
    WITH {SLOTS_SQL}
    SELECT series, count(*) OVER w AS n, min(value) OVER w AS min_value,
        max(value) OVER w AS max_value, avg(value) OVER w AS avg_value, value AS latest_value,
        ts AS latest_ts, arrived_at AS latest_arrived_at
    FROM arrived WINDOW w AS (PARTITION BY series)
    QUALIFY row_number() OVER (PARTITION BY series ORDER BY arrived_at DESC, seq DESC) = 1
"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's readings into sessions separated by inactivity gaps."""
    return _run_stream_job(spark, data_dir, windows.activity_sessions)


STREAM_ACTIVITY_SESSIONS_SQL = f"""
    WITH {SLOTS_SQL},
    marked AS (
        SELECT *, arrived_at - INTERVAL 150 SECONDS
            > lag(arrived_at) OVER (PARTITION BY series ORDER BY arrived_at) AS opens
        FROM feed WHERE series IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY series ORDER BY arrived_at) AS session
        FROM marked)
    SELECT series, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS n,
        avg(value) AS avg_value
    FROM numbered GROUP BY series, session
"""


def stream_family_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-family statistics over five-minute windows that slide every minute."""
    return _run_stream_job(spark, data_dir, windows.family_sliding_statistics)


STREAM_FAMILY_SLIDING_STATS_SQL = f"""
    WITH {SLOTS_SQL}
    SELECT {FAMILY_SQL} AS family, window_start, count(*) AS n, count(DISTINCT series) AS active_series,
        min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
    FROM (SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start
          FROM timely)
    GROUP BY ALL
"""


def stream_peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors, such as shaded panels, that average less than half of their peers' mean."""
    return _run_stream_job(spark, data_dir, windows.peer_deviations)


STREAM_PEER_DEVIATION_SQL = f"""
    WITH {SLOTS_SQL},
    means AS (
        SELECT series, {FAMILY_SQL} AS family, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start,
            sum(value) AS total, count(*) AS n
        FROM timely GROUP BY ALL)
    SELECT own.series, family, window_start, own.total / own.n AS avg_value, count(*) AS peers,
        sum(peer.total) / sum(peer.n) AS peer_avg
    FROM means own JOIN means peer USING (family, window_start) WHERE peer.series != own.series
    GROUP BY ALL HAVING peers >= 2 AND peer_avg >= 3 AND avg_value < peer_avg / 2
"""


def stream_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag live readings well outside the historical range for their series and hour of day."""
    archived = read_table(spark, data_dir, "archive_readings")
    set_up = partial(anomalies.baseline_deviations, archived=archived)
    return _run_stream_job(spark, data_dir, set_up, in_any_order=True)


STREAM_BASELINE_DEVIATION_SQL = f"""
    WITH {SLOTS_SQL}, {READINGS_SQL},
    baselines AS (
        SELECT series, hour(ts) AS hour, min(value) AS usual_min, max(value) AS usual_max
        FROM writes GROUP BY ALL HAVING count(value) >= 10)
    SELECT seq, d.series, ts, value, usual_min, usual_max,
        if(value < usual_min, 'low', 'high') AS direction
    FROM dated d JOIN baselines b ON b.series = d.series AND b.hour = hour(ts)
    WHERE greatest(usual_min - value, value - usual_max) > (usual_max - usual_min) / 4
"""


def stream_hourly_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly statistics as late readings and corrections arrive in the archive."""
    return _run_stream_job(
        spark, data_dir, upserts.hourly_rollup, "archive_readings", in_any_order=True
    )


STREAM_HOURLY_ROLLUP_UPSERT_SQL = f"""
    WITH {READINGS_SQL},
    marked AS (
        SELECT series, ts, if(seq = max(seq) OVER (PARTITION BY series, ts), w.value, NULL) AS value
        FROM writes w WHERE w.value IS NOT NULL)
    SELECT series, date_trunc('hour', ts) AS hour_start, {SUMMARY_AGGREGATES_SQL},
        count(*) - count(value) AS replaced
    FROM marked GROUP BY ALL
"""


def stream_approx_fleet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute reading counts, with approximate active sensor counts and percentiles."""
    return _run_stream_job(spark, data_dir, windows.fleet_overview)


def stream_adaptive_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in live readings using per-series models that are updated online."""
    archived = read_table(spark, data_dir, "archive_readings")
    return _run_stream_job(
        spark, data_dir, partial(anomalies.adaptive_anomalies, archived=archived)
    )
