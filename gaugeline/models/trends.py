"""Linear trend fitting and change point detection for each series."""

from collections.abc import Iterator
from datetime import date
from fractions import Fraction
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    flatten,
    inline_outer,
    pandas_udf,
    sort_array,
    struct,
)

from gaugeline.analytics.distributions import daily_percentiles
from gaugeline.functions.time import DAY, MICROS, epoch_micros
from gaugeline.operators.readings import filter_date_range
from gaugeline.operators.salting import salted_join
from gaugeline.operators.spread import repartition_by_hash
from gaugeline.sources.scratch import materialize

# Maximum amount by which a robust fit's mean absolute error may exceed the optimum.
TOLERANCE = 0.04

_SOLVER_TOLERANCE = 0.01
_TIME_BINS = 2048
_BINS_PER_DOUBLING = 8
_UNDAMPED_ITERATIONS = 4
_FIT_SCHEMA = "series STRING, n LONG, slope_per_day DOUBLE, intercept DOUBLE, abs_error DOUBLE, done BOOLEAN"


def _regression_points(
    readings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Filter readings to the date range and add ``x``, the fractional days since ``first_day``."""
    x_sql = f"(unix_micros(ts) - ({epoch_micros(first_day)})) / {DAY * MICROS} AS x"
    return filter_date_range(readings, first_day, last_day).selectExpr(
        "series", "ts", x_sql, "value"
    )


def fit_ols_trends(readings: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Fit a least-squares line to each series with at least two readings in the date range."""
    is_constant = "min(value) = max(value)"
    grouped = _regression_points(readings, first_day, last_day).groupBy("series")
    return grouped.agg(
        F.count("*").alias("n"),
        expr(f"if({is_constant}, 0, regr_slope(value, x)) AS slope_per_day"),
        expr(f"if({is_constant}, min(value), regr_intercept(value, x)) AS intercept"),
        expr(f"if({is_constant}, NULL, regr_r2(value, x)) AS r_squared"),
    ).where("n >= 2")


def fit_lad_trends(readings: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Fit a least absolute deviations (LAD) line to each series, within ``TOLERANCE`` per reading.

    Fitting uses aggregates only, following Park and Klabjan (2016). Each iteration bins readings
    by time and residual, with finer bins near the current line. No bin mixes residual signs, so
    the bins give that line's exact error. The best fit to the bin centroids gives a lower bound on
    the error of any line and becomes the next candidate. A series converges once either line's
    error is known to be within tolerance of that bound. A sparse series has one reading per bin
    and converges in one iteration. Bins are progressively refined, so every series converges.
    """
    points = _regression_points(readings, first_day, last_day).drop("ts")
    num_days = (last_day - first_day).days + 1
    pending_points = points.selectExpr("*", "0D AS slope_per_day", "0D AS intercept")
    converged_fits = []
    for iteration in count():
        # Damp later iterations with half steps, as full steps can oscillate around a flat optimum.
        step_size = 1.0 if iteration < _UNDAMPED_ITERATIONS else 0.5
        resolution = 2 ** (iteration // _UNDAMPED_ITERATIONS)
        fits = materialize(
            _run_lad_iteration(pending_points, num_days, resolution, step_size)
        )
        converged_fits.append(fits.where("done AND n >= 2").drop("done"))
        unconverged_fits = fits.where("NOT done").select(
            "series", "slope_per_day", "intercept"
        )
        if unconverged_fits.isEmpty():
            return reduce(DataFrame.union, converged_fits)
        pending_points = materialize(
            salted_join(points, unconverged_fits, ["series"], spread_by="x")
        )
        points = pending_points.select(points.columns)


def _run_lad_iteration(
    points: DataFrame, num_days: int, resolution: int, step_size: float
) -> DataFrame:
    """Run one LAD iteration; return each series' updated fit and its ``done`` convergence flag."""
    residuals = points.selectExpr(
        "*", "value - intercept - slope_per_day * x AS residual"
    )
    fit_cols = ["series", "slope_per_day", "intercept"]
    residual_bin = f"ceil({_BINS_PER_DOUBLING * resolution} * log2(1 + abs(residual)))"
    bins = residuals.groupBy(
        *fit_cols,
        expr(f"floor(x / {num_days} * {_TIME_BINS * resolution})"),
        expr(f"sign(residual) * {residual_bin}"),
    ).agg(
        expr("""
            array(double(count(*)), avg(x), avg(residual), max(x) - min(x),
                  max(residual) - min(residual)) AS cell
        """)
    )

    def update_fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _update_lad_fit(
                        np.asarray(series_bins.values).reshape(-1, 5), step_size, **fit
                    )
                    for series_bins, fit in zip(
                        batch["cells"], batch.select(fit_cols).to_pylist()
                    )
                ]
            )

    collected_bins = flatten(collect_list("cell")).alias("cells")
    return (
        repartition_by_hash(bins, "series")
        .groupBy(fit_cols)
        .agg(collected_bins)
        .mapInArrow(update_fits, _FIT_SCHEMA)
    )


def _update_lad_fit(
    bins: np.ndarray,
    step_size: float,
    series: str,
    slope_per_day: float,
    intercept: float,
) -> dict:
    weights, x, residuals, x_ranges, residual_ranges = bins.T
    slope_delta, intercept_delta, lower_bound = _fit_weighted_lad(x, residuals, weights)
    error = weights @ np.abs(residuals)
    if not (x_ranges.any() or residual_ranges.any()):
        # Every bin is a single point, so the lower bound is the candidate's exact error.
        error = lower_bound
        converged = True
        step_size = 1.0
    else:
        roundoff = 1e-14 * (error + abs(intercept) * weights.sum())
        converged = (
            error - lower_bound
            <= (TOLERANCE - _SOLVER_TOLERANCE) * weights.sum() + roundoff
        )
        step_size = 0.0 if converged else step_size
    return {
        "series": series,
        "n": int(weights.sum()),
        "slope_per_day": slope_per_day + step_size * slope_delta,
        "intercept": intercept + step_size * intercept_delta,
        "abs_error": error,
        "done": bool(converged),
    }


def _fit_weighted_lad(
    x: np.ndarray, y: np.ndarray, w: np.ndarray
) -> tuple[float, float, float]:
    """Return the slope, intercept and absolute error of an approximate weighted LAD fit.

    For a given slope, the optimal intercept is the weighted median residual. The error is then
    convex in the slope, which is found by bisection on the sign of the error's derivative.
    """
    half_weight = w.sum() / 2

    def evaluate_slope(slope: float) -> tuple[float, float]:
        residuals = y - slope * x
        order = np.argsort(residuals)
        weights = w[order]
        cum_weights = weights.cumsum()
        upper_weights = np.clip(cum_weights - half_weight, 0, weights)
        return (
            residuals[order[cum_weights.searchsorted(half_weight)]],
            (weights - 2 * upper_weights) @ x[order],
        )

    leverage = w @ np.abs(x - x.mean())
    low, high = (-16.0, 16.0) if np.ptp(x) else (0.0, 0.0)
    while low < high and evaluate_slope(low)[1] > 1e-12 * leverage:
        low, high = 16 * low, low
    while low < high and evaluate_slope(high)[1] < -1e-12 * leverage:
        low, high = high, 16 * high
    slope = (low + high) / 2
    while (
        high - slope
    ) * leverage > _SOLVER_TOLERANCE * w.sum() and low < slope < high:
        low, high = (low, slope) if evaluate_slope(slope)[1] > 0 else (slope, high)
        slope = (low + high) / 2
    intercept = evaluate_slope(slope)[0]
    return slope, intercept, w @ np.abs(y - (intercept + slope * x))


def segment_by_level(readings: DataFrame) -> DataFrame:
    """Split each series' daily medians into constant-level segments using binary segmentation.

    Each series is aggregated to one value per day before it is collected into a single row.
    """
    sorted_days = sort_array(collect_list(struct("reading_date", "p50"))).alias("days")
    medians = daily_percentiles(readings, [50]).groupBy("series").agg(sorted_days)
    segment_udf = pandas_udf(
        _segment_batch, "ARRAY<STRUCT<start: INT, stop: INT, level: DOUBLE>>"
    )
    return medians.select("*", inline_outer(segment_udf("days.p50"))).selectExpr(
        "series",
        "days[start].reading_date AS first_date",
        "days[stop - 1].reading_date AS last_date",
        "bigint(stop - start) AS dates",
        "level AS level_value",
    )


def _segment_batch(medians: pd.Series) -> pd.Series:
    return medians.map(lambda levels: _segment(levels.tolist()))


def _segment(levels: list[int]) -> list[dict]:
    """Split segments while a split more than halves the squared error, using exact fractions."""
    prefix_sums = list(accumulate(levels, initial=0))
    prefix_squares = list(accumulate((level * level for level in levels), initial=0))

    def sse(start: int, stop: int) -> Fraction:
        count = stop - start
        total = prefix_sums[stop] - prefix_sums[start]
        return Fraction(
            (prefix_squares[stop] - prefix_squares[start]) * count - total * total,
            count,
        )

    segments, stack = [], [(0, len(levels))]
    while stack:
        start, stop = stack.pop()
        splits = [
            (sse(start, split) + sse(split, stop), split)
            for split in range(start + 2, stop - 1)
        ]
        split_sse, split = min(splits, default=(sse(start, stop), None))
        if 2 * split_sse < sse(start, stop):
            stack += [(split, stop), (start, split)]
        else:
            level = (prefix_sums[stop] - prefix_sums[start]) / (stop - start)
            segments.append({"start": start, "stop": stop, "level": level})
    return segments
