"""Order-dependent time series statistics. Long series are processed in blocks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, timestamp_micros, when

from gaugeline.functions.numbers import difference
from gaugeline.functions.summaries import SUMMARY_MERGES
from gaugeline.functions.time import DAY, HOUR, MICROS, date_of_day
from gaugeline.operators.blocks import Blocks, split_groups
from gaugeline.operators.quantiles import exact_percentiles
from gaugeline.operators.trailing import aggregate_trailing_window
from gaugeline.sources.scratch import materialize


def time_ordered_blocks(readings: DataFrame) -> Blocks:
    """Split each series into blocks ordered by ``us``, the timestamp in epoch microseconds."""
    with_micros = readings.selectExpr("series", "ts", "value", "unix_micros(ts) AS us")
    return split_groups(with_micros, ["series"], "us")


def rate_of_change(readings: DataFrame) -> DataFrame:
    """Compute each reading's delta from the previous reading and its rate of change per second."""
    lagged = time_ordered_blocks(readings).with_previous(
        last_us="us", last_value="value"
    )
    return lagged.selectExpr(
        "series",
        "ts",
        "value",
        "value - last_value AS delta",
        "us - last_us AS elapsed_us",
        f"(value - last_value) / ((us - last_us) / {MICROS}) AS per_second",
    )


def moving_statistics(readings: DataFrame, window_seconds: int) -> DataFrame:
    """Add the series' count, min, max and mean over a trailing window of ``window_seconds``."""
    partials = readings.selectExpr(
        "series",
        "value",
        "unix_micros(ts) AS us",
        "value AS max_value",
        "value AS min_value",
        "double(value) AS sum_value",
        "1L AS n",
    )
    windows = aggregate_trailing_window(
        partials,
        ["series"],
        "us",
        window_seconds * MICROS,
        SUMMARY_MERGES,
        ["series", "us"],
    )
    statistics = ["n", "min_value", "max_value", "sum_value / n AS avg_value"]
    return windows.selectExpr(
        "series", "timestamp_micros(us) AS ts", "value", *statistics
    )


def daily_integral(readings: DataFrame, max_hold_seconds: int) -> DataFrame:
    """Integrate each series per day, forward-filling values for up to ``max_hold_seconds``."""
    day_us = DAY * MICROS
    intervals = (
        time_ordered_blocks(readings)
        .with_next(next_us="us")
        .selectExpr("*", f"least(next_us, us + {max_hold_seconds * MICROS}) AS until")
        .selectExpr(
            "*",
            f"explode(sequence(us - pmod(us, {day_us}), until - 1, {day_us})) AS midnight",
        )
        .selectExpr(
            "*",
            f"least(until, midnight + {day_us}) - greatest(us, midnight) AS held_us",
        )
    )
    day = date_of_day(expr(f"midnight div {day_us}")).alias("reading_date")
    daily_totals = intervals.groupBy("series", day).agg(
        F.sum("held_us").alias("covered_us"),
        expr(
            "double(sum(cast(value AS DECIMAL(19)) * cast(held_us AS DECIMAL(11)))) AS area"
        ),
    )
    return daily_totals.selectExpr(
        "series",
        "reading_date",
        f"covered_us / {MICROS} AS covered_seconds",
        f"area / {HOUR * MICROS} AS value_hours",
        "area / covered_us AS weighted_avg",
    )


def resample(readings: DataFrame, step_seconds: int, max_gap_seconds: int) -> DataFrame:
    """Resample to a regular grid, linearly interpolating gaps of up to ``max_gap_seconds``."""
    step = f"{step_seconds * MICROS}L"
    grid_points = (
        time_ordered_blocks(readings)
        .with_next(next_us="us", next_value="value")
        .selectExpr(
            "*",
            f"us + pmod(-us, {step}) AS first_point",
            f"if(next_us - us <= {max_gap_seconds * MICROS}, next_us - 1, us) AS reach",
        )
        .where("first_point <= reach")
        .selectExpr("*", f"explode(sequence(first_point, reach, {step})) AS point")
    )
    is_interpolated = expr("point > us")
    delta = (
        difference("next_value", "value") * expr("point - us") / expr("next_us - us")
    )
    return grid_points.select(
        "series",
        timestamp_micros("point").alias("grid_ts"),
        (col("value") + when(is_interpolated, delta).otherwise(0.0)).alias("value"),
        is_interpolated.alias("interpolated"),
    )


def compute_reading_gaps(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``gap_us`` ending at each reading's ``us``, and series medians as ``usual_us``."""
    lagged = (
        time_ordered_blocks(readings)
        .with_previous(last_us="us")
        .where("last_us IS NOT NULL")
    )
    gaps = materialize(lagged.selectExpr("series", "us", "us - last_us AS gap_us"))
    return gaps, exact_percentiles(
        gaps, ["series"], "gap_us", {"usual_us": 50}, ["series", "us"]
    )


def reporting_gaps(
    readings: DataFrame, min_seconds: int = 60, factor: float = 2.5
) -> DataFrame:
    """Find gaps longer than both ``min_seconds`` and ``factor`` times the series' median gap."""
    gaps, median_gaps = compute_reading_gaps(readings)
    return (
        gaps.where(f"gap_us > {min_seconds * MICROS}")
        .join(median_gaps, "series")
        .where(f"gap_us > {factor} * usual_us")
        .selectExpr(
            "series",
            "timestamp_micros(us - gap_us) AS gap_start",
            "timestamp_micros(us) AS gap_end",
            "gap_us",
            "usual_us",
        )
    )


def constant_runs(readings: DataFrame, min_length: int) -> DataFrame:
    """Find maximal runs of at least ``min_length`` consecutive readings with the same value.

    Runs are detected per block. Only a block's first and last runs can cross a block boundary, so
    only those are shuffled by series and merged.
    """
    blocks = time_ordered_blocks(readings)
    block_runs = (
        blocks.rows.selectExpr(
            "*",
            f"int(NOT value <=> lag(value) {blocks.over()}) AS changed",
            f"lead(us) {blocks.over()} IS NULL AS is_last",
        )
        .selectExpr("*", f"sum(changed) {blocks.over()} AS run")
        .groupBy("series", "block", "run", "value")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n"),
            expr("block > 0 AND (run = 1 OR bool_or(is_last)) AS at_cut"),
        )
    )
    columns = ["series", "value", "first_ts", "last_ts", "n"]
    runs = block_runs.where("NOT at_cut").select(columns)
    if blocks.cuts is not None:
        runs = runs.unionByName(
            _merge_partial_runs(block_runs.where("at_cut")).select(columns)
        )
    return runs.where(col("n") >= min_length)


def _merge_partial_runs(partial_runs: DataFrame) -> DataFrame:
    window = Window.partitionBy("series").orderBy("first_ts")
    is_continuation = (lag("value").over(window) == col("value")) & (col("run") == 1)
    return (
        partial_runs.withColumn("starts", when(is_continuation, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(window))
        .groupBy("series", "run", "value")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n").alias("n"),
        )
    )


def arrival_lags(feed: DataFrame, late_seconds: int = 120) -> DataFrame:
    """Compute lag statistics and late, early and out-of-order counts per series of a raw feed."""
    lags = feed.where("series IS NOT NULL AND ts IS NOT NULL").selectExpr(
        "series", "seq", "ts", "unix_micros(arrived_at) - unix_micros(ts) AS lag_us"
    )
    medians = exact_percentiles(
        lags, ["series"], "lag_us", {"median_lag_us": 50}, ["seq"]
    )
    arrivals = split_groups(lags, ["series"], "seq").with_previous(last_ts="ts")
    lag_stats = arrivals.groupBy("series").agg(
        F.min("lag_us").alias("min_lag_us"),
        F.max("lag_us").alias("max_lag_us"),
        expr(f"count_if(lag_us > {late_seconds * MICROS}) AS late"),
        expr("count_if(lag_us < 0) AS ahead"),
        expr("count_if(ts < last_ts) AS out_of_order"),
    )
    return lag_stats.join(medians, "series").select(
        "series",
        "n",
        "min_lag_us",
        "median_lag_us",
        "max_lag_us",
        "late",
        "ahead",
        "out_of_order",
    )
