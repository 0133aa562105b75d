"""Rollups by calendar period. Partial aggregation reduces high-volume series before a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
)

from gaugeline.functions.series import family_of
from gaugeline.functions.summaries import (
    SUMMARY_COLUMNS,
    describe,
    merge_summaries,
    summarize,
    summary_mean,
)
from gaugeline.functions.time import (
    GRAINS,
    HOUR,
    grain_start,
    hour_of_day,
    period_index,
    period_start,
    utc_date,
)
from gaugeline.operators.readings import COMPLETE
from gaugeline.operators.spread import repartition_by_hash


def reading_date() -> Column:
    """Return the UTC date of ``ts``, aliased as ``reading_date``."""
    return utc_date("ts").alias("reading_date")


def explode_periods(grains: Sequence[str], ts_col: str) -> Column:
    """Return a generator column that emits one ``grain, period_start`` row per grain."""
    periods = (
        struct(
            lit(grain).alias("grain"), grain_start(ts_col, grain).alias("period_start")
        )
        for grain in grains
    )
    return inline(array(*periods))


def calendar_statistics(
    readings: DataFrame, grains: Sequence[str] = GRAINS, hourly: DataFrame | None = None
) -> DataFrame:
    """Compute the summary and mean per series and period at each requested grain.

    Readings are aggregated once; hours are rolled up from minutes, and longer periods from hours.
    ``hourly`` holds summaries of additional readings, keyed by ``hour_start``, which are included
    in every grain except minute.
    """
    if not grains or set(grains) - set(GRAINS):
        raise ValueError(f"choose one or more grains from {', '.join(GRAINS)}")

    def roll_up(
        grain: str, df: DataFrame, ts_col: str, aggregates: list[Column]
    ) -> DataFrame:
        periods = df.groupBy("series", grain_start(ts_col, grain).alias("period_start"))
        return periods.agg(*aggregates).select(lit(grain).alias("grain"), "*")

    rollups = []
    if "minute" in grains:
        rollups.append(roll_up("minute", readings, "ts", summarize()))
        hours = roll_up("hour", rollups[0], "period_start", merge_summaries())
    else:
        hours = roll_up("hour", readings, "ts", summarize())
    if hourly is not None:
        preaggregated = hourly.selectExpr(
            "'hour'", "series", "hour_start", *SUMMARY_COLUMNS
        )
        hours = roll_up(
            "hour", hours.union(preaggregated), "period_start", merge_summaries()
        )
    if "hour" in grains:
        rollups.append(hours)
    if coarse_grains := [grain for grain in GRAINS[2:] if grain in grains]:
        exploded = hours.select(
            "series", *SUMMARY_COLUMNS, explode_periods(coarse_grains, "period_start")
        )
        rollups.append(
            exploded.groupBy("grain", "series", "period_start").agg(*merge_summaries())
        )
    return reduce(DataFrame.union, rollups).select("*", summary_mean())


def daily_summaries(readings: DataFrame) -> DataFrame:
    """Return one summary per series and ``reading_date``."""
    return readings.groupBy("series", reading_date()).agg(*summarize())


def hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the ``mean`` per series and ``hour``, expressed as hours since the epoch."""
    hour = period_index("ts", HOUR).alias("hour")
    return readings.groupBy("series", hour).agg(avg("value").alias("mean"))


def hourly_curves(readings: DataFrame) -> DataFrame:
    """Return one row per series with arrays of its ascending ``hours`` and their ``means``.

    The arrays hold at most 8,784 entries per year, regardless of how often a sensor reports.
    """
    points = sort_array(collect_list(struct("hour", "mean"))).alias("points")
    curves = (
        repartition_by_hash(hourly_means(readings), "series")
        .groupBy("series")
        .agg(points)
    )
    return curves.selectExpr("series", "points.hour AS hours", "points.mean AS means")


def family_rollup(readings: DataFrame) -> DataFrame:
    """Compute daily statistics per series, per family and for the whole fleet."""
    memberships = expr(
        "stack(3, 'series', series, 'family', family, 'fleet', 'all') AS (scope, member)"
    )
    keys = ["scope", "member", "reading_date"]
    return (
        daily_summaries(readings)
        .select("*", family_of())
        .select("*", memberships)
        .groupBy(*keys)
        .agg(count("*").alias("series_count"), *merge_summaries())
        .select(
            *keys,
            "series_count",
            "n",
            "sum_value",
            "min_value",
            "max_value",
            summary_mean(),
        )
    )


def top_series_by_range(readings: DataFrame, top: int) -> DataFrame:
    """Return each day's ``top`` series by value range. Spark also applies the limit pre-shuffle."""
    rank_window = Window.partitionBy("reading_date").orderBy(desc("swing"), "series")
    return (
        daily_summaries(readings)
        .withColumn("swing", expr("max_value - min_value"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top)
        .select("reading_date", "place", "series", "swing", "max_value", "min_value")
    )


def hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation per series and hour of day, across all dates."""
    # Merging partial variances can leave a rounding error where all values are equal.
    stddev_expr = "if(count(*) > 1 AND min(value) = max(value), 0, stddev_samp(value))"
    return readings.groupBy("series", hour_of_day("ts").alias("hour_of_day")).agg(
        count("*").alias("n"),
        count_distinct(utc_date("ts")).alias("dates"),
        avg("value").alias("avg_value"),
        expr(stddev_expr).alias("stddev_value"),
    )


def downsample(readings: DataFrame, bucket_seconds: int) -> DataFrame:
    """Keep the first, last, lowest and highest reading of each bucket (M4; Jugel et al. 2014)."""
    m4_points = expr("""
        array_distinct(array(
            min(struct(ts, value)),
            max(struct(ts, value)),
            min_by(struct(ts, value), struct(value, ts)),
            min_by(struct(ts, value), struct(~value, ts))
        )) AS landmarks
    """)
    bucket = period_start("ts", bucket_seconds).alias("bucket_start")
    buckets = readings.groupBy("series", bucket).agg(m4_points)
    return buckets.select("series", "bucket_start", inline("landmarks"))


def combined_daily_statistics(archived: DataFrame, live: DataFrame) -> DataFrame:
    """Deduplicate archived and live readings, preferring live, and compute daily statistics."""
    combined = archived.selectExpr(
        "series", "ts", "value", "seq AS archive_seq"
    ).unionByName(
        live.selectExpr("series", "ts", "value", "seq AS live_seq"),
        allowMissingColumns=True,
    )
    deduplicated = (
        combined.where(COMPLETE)
        .groupBy("series", "ts")
        .agg(
            expr(
                "coalesce(max_by(value, live_seq), max_by(value, archive_seq)) AS value"
            ),
            expr("count(live_seq) > 0 AS is_live"),
        )
    )
    live_count = count_if("is_live").alias("live_n")
    return deduplicated.groupBy("series", reading_date()).agg(*describe(), live_count)


def build_series_catalog(writes: DataFrame) -> DataFrame:
    """Summarise raw writes per series: family, row counts, time range and latest value."""
    per_timestamp = writes.groupBy("series", "ts").agg(
        count("*").alias("writes"),
        expr("count_if(value IS NULL) AS null_writes"),
        expr("max_by(value, if(value IS NULL, NULL, seq)) AS value"),
    )
    return (
        per_timestamp.withColumn("ts", expr("if(value IS NULL, NULL, ts)"))
        .groupBy("series")
        .agg(
            struct(
                F.sum("writes").alias("writes"),
                F.sum("null_writes").alias("null_writes"),
                count("value").alias("n"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                max_by("value", "ts").alias("latest_value"),
            ).alias("facts")
        )
        .select("series", family_of(), "facts.*")
    )
