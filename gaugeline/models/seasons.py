"""Seasonality detection, seasonal decomposition and day-ahead forecasting."""

from collections.abc import Callable
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pandas_udf, posexplode_outer, size

from gaugeline.analytics.rollups import hourly_curves, hourly_means
from gaugeline.functions.correlation import pearson
from gaugeline.functions.time import HOUR, instant, period_of

MAX_PERIOD_HOURS = 48
MIN_PAIRS = 48
MIN_STRENGTH = 0.5
MIN_HISTORY_HOURS = 72

_RECENT_HOURS = 96
_MIN_CYCLES = 5
_PAIRS_PER_BATCH = 2_000_000


def dominant_periods(readings: DataFrame) -> DataFrame:
    """Detect each series' period: the first strong hourly autocorrelation peak after a trough."""
    period_udf = pandas_udf(_detect_period_batch, "period_hours INT, strength DOUBLE")
    periods = hourly_curves(readings).select(
        "series", period_udf("hours", "means").alias("found")
    )
    return periods.select("series", "found.*")


def forecast_day(readings: DataFrame, day: date) -> DataFrame:
    """Forecast the hourly means of ``day`` from the readings before it.

    Fits a seasonal model with drift to each series, choosing the period whose lagged differences
    vary least. Taking the median of recent cycles makes it robust to faulty days and error codes.
    """
    first_hour = period_of(day, HOUR)
    history = hourly_curves(readings.where(col("ts") < instant(day)))
    forecasts = pandas_udf(_forecast_batch, "ARRAY<DOUBLE>")(
        lit(first_hour), "hours", "means"
    )
    return (
        history.where(size("hours") >= MIN_HISTORY_HOURS)
        .select("series", posexplode_outer(forecasts).alias("hour", "forecast"))
        .selectExpr(
            "series",
            f"timestamp_seconds(({first_hour}L + hour) * {HOUR}) AS hour_start",
            "forecast",
        )
    )


def _compare_at_lags(
    hours: np.ndarray,
    means: np.ndarray,
    max_lag: int,
    compare: Callable[..., tuple[np.ndarray, ...]],
) -> list[np.ndarray]:
    """Evaluate ``compare(means, later)`` for each lag from 1 to ``max_lag`` hours.

    Each row of ``later`` holds the means exactly one lag ahead, with NaN for missing hours. Lags
    are processed in batches for long histories.
    """
    # Cap gaps longer than the maximum lag so that a clock reset to 1970 can't inflate the array.
    positions = np.minimum(np.diff(hours, prepend=hours[0]), max_lag + 1).cumsum()
    dense_means = np.full(positions[-1] + max_lag + 1, np.nan)
    dense_means[positions] = means
    batches = np.array_split(
        np.arange(1, max_lag + 1), max_lag * len(means) // _PAIRS_PER_BATCH + 1
    )
    results = (
        compare(means, dense_means[batch[:, None] + positions]) for batch in batches
    )
    return [np.concatenate(parts) for parts in zip(*results)]


def _detect_period_batch(hours: pd.Series, means: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(_detect_period, hours, means), columns=["period_hours", "strength"]
    )


def _detect_period(
    hours: np.ndarray, means: np.ndarray
) -> tuple[int | None, float | None]:
    pair_counts, acf = _compare_at_lags(hours, means, MAX_PERIOD_HOURS + 1, pearson)
    acf[pair_counts < MIN_PAIRS] = np.nan
    prev_acf = acf[:-2]
    curr_acf = acf[1:-1]
    next_acf = acf[2:]
    had_trough = np.logical_or.accumulate(prev_acf < 0)
    peaks = np.flatnonzero(
        (curr_acf >= MIN_STRENGTH)
        & (curr_acf > prev_acf)
        & (curr_acf >= next_acf)
        & had_trough
    )
    return (peaks[0] + 2, curr_acf[peaks[0]]) if len(peaks) else (None, None)


def _median_of_rows(rows: np.ndarray) -> np.ndarray:
    """Return the median of each row, ignoring NaNs. An all-NaN row yields NaN."""
    sorted_rows = np.sort(rows, axis=1)
    counts = (~np.isnan(rows)).sum(axis=1)
    index = np.arange(len(rows))
    return (sorted_rows[index, (counts - 1) // 2] + sorted_rows[index, counts // 2]) / 2


def _forecast_batch(
    first_hours: pd.Series, hours: pd.Series, means: pd.Series
) -> pd.Series:
    return pd.Series(map(_forecast, first_hours, hours, means))


def _lag_difference_stats(
    means: np.ndarray, later: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pair count, median difference and dispersion around that median for each lag."""
    diffs = later - means
    pair_counts = (~np.isnan(diffs)).sum(axis=1)
    median_diffs = _median_of_rows(diffs)
    log_deviation_sums = np.nansum(
        np.log1p(np.abs(diffs - median_diffs[:, None])), axis=1
    )
    return pair_counts, median_diffs, log_deviation_sums / np.maximum(pair_counts, 1)


def _forecast(first_hour: int, hours: np.ndarray, means: np.ndarray) -> np.ndarray:
    last_level = np.median(means[-24:])
    pair_counts, median_diffs, dispersion = _compare_at_lags(
        hours, means, MAX_PERIOD_HOURS, _lag_difference_stats
    )
    has_enough_pairs = 4 * pair_counts >= len(means)
    if not has_enough_pairs.any():
        return np.full(24, last_level)
    # Multiples of a period fit about as well as the period itself. The shortest averages over the
    # most cycles, and the longest gives the best drift estimate.
    best_lags = (
        np.flatnonzero(
            has_enough_pairs & (dispersion <= dispersion[has_enough_pairs].min() + 0.1)
        )
        + 1
    )
    period = best_lags[0]
    drift = median_diffs[best_lags[-1] - 1] / best_lags[-1]
    is_recent = hours > hours[-1] - max(_RECENT_HOURS, _MIN_CYCLES * period)
    lags = first_hour + np.arange(24)[:, None] - hours[is_recent]
    in_phase_values = np.where(
        lags % period == 0, means[is_recent] + drift * lags, np.nan
    )
    return np.nan_to_num(_median_of_rows(in_phase_values), nan=last_level)


def decompose(readings: DataFrame) -> DataFrame:
    """Decompose each series' hourly means into additive trend, seasonal and residual components.

    The trend is a centred 24-hour moving average with half weight on both endpoints. The seasonal
    component is the mean detrended value for each hour of the day, centred on zero.
    """

    def centred_window_sql(aggregate: str) -> str:
        frame = "PARTITION BY series ORDER BY hour RANGE BETWEEN {0} PRECEDING AND {0} FOLLOWING"
        return " + ".join(
            f"{aggregate} OVER ({frame.format(radius)})" for radius in (11, 12)
        )

    hour_window = "OVER (PARTITION BY series, pmod(hour, 24))"
    series_window = "OVER (PARTITION BY series)"
    return (
        hourly_means(readings)
        .selectExpr(
            "*",
            f"({centred_window_sql('sum(mean)')}) / ({centred_window_sql('count(*)')}) AS trend",
        )
        .selectExpr(
            "*",
            f"avg(mean - trend) {hour_window} AS effect",
            f"min(hour) {hour_window} AS first_hour",
        )
        .selectExpr(
            "*",
            f"effect - avg(if(hour = first_hour, effect, NULL)) {series_window} AS seasonal",
        )
        .selectExpr(
            "series",
            f"timestamp_seconds(hour * {HOUR}) AS hour_start",
            "mean AS avg_value",
            "trend",
            "seasonal",
            "mean - trend - seasonal AS residual",
        )
    )
