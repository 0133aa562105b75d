"""Daily time series features that are robust to error codes and isolated spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor

from gaugeline.functions.time import DAY, MINUTE, date_of_day, period_index
from gaugeline.operators.spread import repartition_by_hash

_TICK_SECONDS = 10 * MINUTE
_LAGS = (1, 2, 3, 4)


def day_features(readings: DataFrame) -> DataFrame:
    """Compute count ``n``, percentiles and lag-difference statistics per series and date.

    Readings are first downsampled to ten-minute means. This caps each series at 144 rows per day,
    which avoids skew in the exact percentiles and window functions here and downstream.
    """
    ticks = readings.groupBy("series", period_index("ts", _TICK_SECONDS).alias("tick"))
    ticks = ticks.agg(avg("value").alias("level"), count("*").alias("n"))
    tick_window = Window.partitionBy("series").orderBy("tick")
    diffs_df = repartition_by_hash(ticks, "series").withColumns(
        {
            f"step{lag}": col("level") - F.lag("level", lag).over(tick_window)
            for lag in _LAGS
        }
    )
    reading_date = date_of_day(floor(col("tick") / (DAY // _TICK_SECONDS))).alias(
        "reading_date"
    )
    daily_df = diffs_df.groupBy("series", reading_date).agg(
        F.sum("n").alias("n"),
        F.expr("sort_array(collect_list(level)) AS levels"),
        F.expr("sort_array(collect_list(abs(step1))) AS steps"),
        F.expr("avg(int(step1 = 0)) AS flat"),
        F.expr("avg(int(step1 * (step2 - step1) < 0)) AS turning"),
        *(
            F.expr(f"avg(log1p(least(abs(step{lag}), 1e3))) AS rough{lag}")
            for lag in _LAGS
        ),
    )

    def quantile_sql(array_col: str, quantile: float) -> str:
        return f"get({array_col}, int(round({quantile} * (size({array_col}) - 1))))"

    return daily_df.selectExpr(
        "* EXCEPT (levels, steps)",
        "size(levels) AS ticks",
        f"{quantile_sql('levels', 0.1)} AS low",
        f"{quantile_sql('levels', 0.3)} AS lower",
        f"{quantile_sql('levels', 0.5)} AS middle",
        f"{quantile_sql('levels', 0.9)} AS high",
        f"{quantile_sql('steps', 0.25)} AS small_step",
        f"{quantile_sql('steps', 0.75)} AS large_step",
    )


# Features used to compare days. Log transforms make deviations comparable across scales.
_DAY_FEATURE_EXPRS = {
    "width": "ln(high - low + 1)",
    "small_step": "ln(small_step + 1)",
    "large_step": "ln(large_step + 0.5)",
    "rough": "rough1",
    "flat": "2 * flat",
}
DEVIATION_FEATURES = [
    *(f"{name}_departure" for name in _DAY_FEATURE_EXPRS),
    "level_departure",
]


def day_deviations(readings: DataFrame) -> DataFrame:
    """Compute each feature's deviation from its baseline, per series and day.

    Most features use the series' median as the baseline. The level uses the previous and next
    days instead, so that a trend or a persistent level shift is not mistaken for a fault.
    """
    series_window = "OVER (PARTITION BY series)"
    date_window = "OVER (PARTITION BY series ORDER BY reading_date)"
    prev_high, next_high = (
        f"{function}(asinh(high)) {date_window}" for function in ("lag", "lead")
    )
    baseline = f"greatest(least(asinh(high), greatest({prev_high}, {next_high})), least({prev_high}, {next_high}))"
    return day_features(readings).selectExpr(
        "series",
        "reading_date",
        "n",
        "ticks",
        *(
            f"coalesce({expr} - median({expr}) {series_window}, 0) AS {name}_departure"
            for name, expr in _DAY_FEATURE_EXPRS.items()
        ),
        f"asinh(high) - {baseline} AS level_departure",
    )


_SHAPE_FEATURE_EXPRS = {
    "ticks": "ticks",
    "middle_height": "try_divide(middle - low, high - low)",
    "floor_height": "abs(lower) / (abs(high) + 1)",
    "step_size": "try_divide(large_step, high - low)",
    "step_evenness": "try_divide(small_step, large_step)",
    "turning": "turning",
    "flat": "flat",
    "daily_climb": "climb / (high - low + 1)",
    **{f"rough_gain{lag}": f"rough{lag} - rough1" for lag in _LAGS[1:]},
}
SHAPE_FEATURES = [*_SHAPE_FEATURE_EXPRS, "climbing_days"]


def shape_features(readings: DataFrame) -> DataFrame:
    """Compute each series' count ``n`` and the medians of its scale-invariant daily features."""
    daily_change = F.expr(
        "middle - lag(middle) OVER (PARTITION BY series ORDER BY reading_date)"
    )
    medians = (
        F.expr(f"median({expr}) AS {name}")
        for name, expr in _SHAPE_FEATURE_EXPRS.items()
    )
    return (
        day_features(readings)
        .withColumn("climb", daily_change)
        .groupBy("series")
        .agg(
            F.sum("n").alias("n"), *medians, F.expr("avg(sign(climb)) AS climbing_days")
        )
        .fillna(0.0, SHAPE_FEATURES)
    )
