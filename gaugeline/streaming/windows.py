"""Windowed statistics of a live feed. Each window is written once, when it is complete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    kll_sketch_get_quantile_bigint,
    lit,
    session_window,
    window,
)

from gaugeline.analytics.sketches import distinct_estimate, series_sketch, value_sketch
from gaugeline.functions.series import family_of
from gaugeline.functions.summaries import (
    SUMMARY_COLUMNS,
    merge_summaries,
    summarize,
    summary_mean,
)
from gaugeline.functions.time import period_index
from gaugeline.operators.readings import filter_valid_readings
from gaugeline.operators.salting import salted_join
from gaugeline.streaming.ingest import with_event_time_watermark
from gaugeline.streaming.job import Reader, StreamJob


def slot_summaries(job: StreamJob, feed: DataFrame) -> Reader:
    """Aggregate readings per series and event-time slot."""
    slot_seconds = job.options.slot_seconds
    slots = with_event_time_watermark(job, feed).groupBy(
        "series", window("ts", f"{slot_seconds} seconds")
    )
    slot = period_index("window.start", slot_seconds).alias("slot")
    return job.append(
        "summaries", slots.agg(*summarize()).select("series", slot, *SUMMARY_COLUMNS)
    )


def activity_sessions(
    job: StreamJob, feed: DataFrame, gap_seconds: int = 150
) -> Reader:
    """Sessionize each series by arrival time, splitting at gaps longer than ``gap_seconds``."""
    # Sessions are shuffled by series alone, so merge them locally first to limit hot-key skew.
    local_merge_key = (
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    )
    job.require_settings({local_merge_key: "true"})
    sessions = (
        job.with_clock(job.admit(feed).where("series IS NOT NULL"), "arrived_at")
        .groupBy("series", session_window("arrived_at", f"{gap_seconds} seconds"))
        .agg(
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            count("*").alias("n"),
            avg("value").alias("avg_value"),
        )
    )
    return job.append("sessions", sessions.drop("session_window"))


def _series_windows(
    job: StreamJob, feed: DataFrame, length: str, slide: str
) -> DataFrame:
    """Aggregate per series and window. All of a window's series are emitted in one micro-batch."""
    windows = with_event_time_watermark(job, feed).groupBy(
        "series", window("ts", length, slide)
    )
    start = col("window.start").alias("window_start")
    return windows.agg(*summarize(wide=True)).select(
        "series", family_of(), start, *SUMMARY_COLUMNS
    )


def family_sliding_statistics(
    job: StreamJob, feed: DataFrame, length: str = "5 minutes", slide: str = "1 minute"
) -> Reader:
    """Compute sliding-window statistics per family, with an exact count of its active series."""

    def aggregate_by_family(summaries: DataFrame) -> DataFrame:
        families = summaries.groupBy("family", "window_start")
        return families.agg(
            *merge_summaries(), count("*").alias("active_series")
        ).select(
            "family",
            "window_start",
            "n",
            "active_series",
            "min_value",
            "max_value",
            summary_mean(),
        )

    summaries = _series_windows(job, feed, length, slide)
    return job.append_finished("family_statistics", summaries, aggregate_by_family)


def peer_deviations(
    job: StreamJob,
    feed: DataFrame,
    length: str = "5 minutes",
    min_peers: int = 2,
    min_peer_avg: float = 3,
) -> Reader:
    """Find series whose mean over a window is below half that of the rest of their family."""

    def find_low_outliers(summaries: DataFrame) -> DataFrame:
        families = summaries.groupBy("family", "window_start").agg(
            expr("count(*) - 1 AS peers"),
            F.sum("sum_value").alias("family_sum"),
            F.sum("n").alias("family_n"),
        )
        peer_avg = expr(
            "try_divide(double(family_sum - sum_value), family_n - n) AS peer_avg"
        )
        families = families.where(f"peers >= {min_peers}")
        return (
            salted_join(
                summaries, families, ["family", "window_start"], spread_by="series"
            )
            .select(
                "series", "family", "window_start", summary_mean(), "peers", peer_avg
            )
            .where(f"peer_avg >= {min_peer_avg} AND avg_value < peer_avg / 2")
        )

    return job.append_finished(
        "findings", _series_windows(job, feed, length, length), find_low_outliers
    )


def fleet_overview(job: StreamJob, feed: DataFrame) -> Reader:
    """Count readings and estimate active series, median and p95 per minute of arrival time."""
    minute_stats = (
        job.with_clock(filter_valid_readings(job.admit(feed)), "arrived_at")
        .groupBy(window("arrived_at", "1 minute"))
        .agg(
            count("*").alias("n"),
            series_sketch().alias("names"),
            value_sketch().alias("levels"),
        )
    )
    overview = minute_stats.select(
        col("window.start").alias("minute_start"),
        "n",
        distinct_estimate("names").alias("active_series"),
        kll_sketch_get_quantile_bigint("levels", lit(0.5)).alias("p50"),
        kll_sketch_get_quantile_bigint("levels", lit(0.95)).alias("p95"),
    )
    return job.append("overview", overview)
