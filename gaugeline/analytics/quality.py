"""Data quality checks: availability, error codes, invalid timestamps and series name typos."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    trim,
)

from gaugeline.analytics.sequences import compute_reading_gaps
from gaugeline.functions.numbers import difference
from gaugeline.functions.series import family_of
from gaugeline.functions.time import DAY, MICROS, epoch_micros
from gaugeline.operators.blocks import split_groups
from gaugeline.operators.quantiles import (
    cumulative_counts,
    exact_percentiles,
    pick_percentiles,
)
from gaugeline.operators.readings import filter_date_range
from gaugeline.operators.salting import salted_join
from gaugeline.sources.scratch import materialize


def availability(
    readings: DataFrame, first_day: date, last_day: date, min_readings: int = 10
) -> DataFrame:
    """Compute the uptime fraction of each series that reported in the period.

    A series is up for 2.5 median intervals after each reading, the same threshold that defines a
    reporting gap. The period start counts as a reading, giving every sensor that grace period.

    A series with fewer than ``min_readings`` readings has no reliable median interval. It falls
    back to the median of the other series in its family, then to the fleet median, and finally to
    the length of the period.
    """
    start_us = epoch_micros(first_day)
    end_us = epoch_micros(last_day + timedelta(days=1))
    readings = filter_date_range(readings, first_day, last_day)
    gaps, median_gaps = compute_reading_gaps(readings)
    edge_gaps = readings.groupBy("series").agg(
        expr(
            f"array(min(unix_micros(ts)) - ({start_us}), {end_us} - max(unix_micros(ts))) AS edges"
        )
    )
    sensors = edge_gaps.join(
        median_gaps.where(f"n + 1 >= {min_readings}").drop("n"), "series", "left"
    )
    sensors = materialize(
        _with_fallback_intervals(materialize(sensors), end_us - start_us)
    )

    gap_counts = gaps.groupBy("series", "gap_us").agg(count("*").alias("times"))
    inner_gaps = (
        split_groups(gap_counts, ["series"], "gap_us").join_per_group(sensors).rows
    )
    outer_gaps = sensors.selectExpr(
        "series", "usual_us", "explode(edges) AS gap_us", "1L AS times"
    )
    downtime_expr = "greatest(gap_us - 5 * usual_us div 2, 0)"
    grouped = outer_gaps.union(inner_gaps.select(outer_gaps.columns)).groupBy(
        "series", "usual_us"
    )
    return grouped.agg(
        expr(f"sum(times * int({downtime_expr} > 0)) AS outages"),
        expr(f"sum(times * {downtime_expr}) AS down_us"),
    ).selectExpr("*", f"1 - down_us / {end_us - start_us} AS availability")


def _with_fallback_intervals(sensors: DataFrame, default_us: int) -> DataFrame:
    """Fill null ``usual_us`` with the family median, then the fleet median, then ``default_us``."""
    sensors = sensors.select("*", family_of())
    scopes = expr("explode(array(concat('family ', family), 'fleet')) AS scope")
    known = sensors.where("usual_us IS NOT NULL").select("series", "usual_us", scopes)
    medians = exact_percentiles(
        known, ["scope"], "usual_us", {"lent_us": 50}, ["scope", "series"]
    )
    medians = materialize(medians.drop("n"))
    [fleet_us] = medians.where("scope = 'fleet'").agg(F.max("lent_us")).first()
    sensors = sensors.withColumn("scope", concat(lit("family "), "family"))
    interval = coalesce("usual_us", "lent_us", lit(fleet_us or default_us)).alias(
        "usual_us"
    )
    sensors = salted_join(sensors, medians, ["scope"], spread_by="series", how="left")
    return sensors.select("series", "edges", interval)


def detect_error_codes(
    readings: DataFrame, factor: int = 10, min_families: int = 2
) -> DataFrame:
    """Find likely firmware error codes: outlier values shared by several sensor families.

    A value is an outlier if it is more than ``factor * (p90 - p10 + 1)`` from its series' median.
    Real spikes rarely have exactly the same value in several families.
    """
    counts = materialize(cumulative_counts(readings, ["series"], "value"))
    quantiles = pick_percentiles(
        counts, ["series"], "value", {"low": 10, "median": 50, "high": 90}
    )
    is_outlier = F.abs(difference("value", "median")) > factor * (
        difference("high", "low") + 1
    )
    value_blocks = split_groups(
        counts.select("series", "value", "count"), ["series"], "value"
    )
    return (
        value_blocks.join_per_group(quantiles)
        .rows.where(is_outlier)
        .groupBy("value")
        .agg(
            F.sum("count").alias("n"),
            count("*").alias("series_count"),
            count_distinct(family_of()).alias("families"),
        )
        .where(col("families") >= min_families)
    )


def repair_timestamps(feed: DataFrame, tolerance_days: int = 30) -> DataFrame:
    """Impute timestamps that are null or more than ``tolerance_days`` from the arrival time.

    ``repaired_ts`` is the arrival time minus the median lag of the series' readings with valid
    timestamps, or the arrival time itself if there are none.
    """
    lags = feed.where("series IS NOT NULL").selectExpr(
        "*", "unix_micros(arrived_at) - unix_micros(ts) AS lag_us"
    )
    has_valid_ts = f"coalesce(abs(lag_us) <= {tolerance_days * DAY * MICROS}, false)"
    valid_rows = lags.where(has_valid_ts)
    median_lags = exact_percentiles(
        valid_rows, ["series"], "lag_us", {"usual_us": 50}, ["seq"]
    )
    repaired_ts = "timestamp_micros(unix_micros(arrived_at) - coalesce(usual_us, 0)) AS repaired_ts"
    invalid_rows = lags.where(f"NOT {has_valid_ts} AND value IS NOT NULL")
    invalid_rows = salted_join(
        invalid_rows, median_lags, ["series"], spread_by="seq", how="left"
    )
    return invalid_rows.selectExpr("seq", "series", "ts", "value", repaired_ts)


def find_name_variants(writes: DataFrame) -> DataFrame:
    """Find likely typos: series names that match a more frequent one except for case or padding."""
    name_counts = writes.groupBy("series").agg(count("*").alias("writes"))
    name_counts = name_counts.withColumn("plain", lower(trim("series")))
    canonical_names = name_counts.groupBy("plain").agg(
        expr("min_by(series, struct(-writes, series)) AS usual_series"),
        F.max("writes").alias("usual_writes"),
    )
    return (
        name_counts.join(canonical_names, "plain")
        .where("series != usual_series")
        .drop("plain")
    )
