"""Test robust trends, level shifts and tiled correlations against brute-force references."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from gaugeline.analytics import peers
from gaugeline.models import seasons, trends
from gaugeline.plans import patterns
from gaugeline.plans.inputs import archived_readings
from gaugeline.schemas import READING_SCHEMA
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_df,
    rows_of,
)


def least_absolute_error(x, y):
    """Return the minimum sum of absolute residuals over all linear fits.

    At least one optimal line passes through two of the points, so checking every pair suffices.
    """
    pairs = combinations(range(len(x)), 2)
    candidate_fits = (
        y[i] + (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i]) for i, j in pairs
    )
    return min(np.abs(y - y_pred).sum() for y_pred in candidate_fits)


def test_lad_trends_are_within_tolerance_of_optimal_fit(spark, any_blocks):
    rng = Random(7)
    times = sorted(rng.sample(range(14 * 86400), 120))
    points = {
        "noisy": [(t, t // 5000 + rng.randrange(30)) for t in times],
        "error codes": [(t, rng.choice([t // 9000] * 9 + [4294967295])) for t in times],
        "two levels": [
            (t, i % 2 * 10**9 + rng.randrange(1000)) for i, t in enumerate(times)
        ],
        "burst": [(86400 + i / 1000, 50 * i + rng.randrange(40)) for i in range(120)],
        "steep": [(t, -(10**5) * t + rng.randrange(9)) for t in times],
        "constant": [(t, 4) for t in times],
        "pair": [(13 * 86400, 0), (13 * 86400 + 1, 1000)],
    }
    rows = [
        (series, timestamp_at(t), value)
        for series in points
        for t, value in points[series]
    ]
    rows += [
        ("pair", timestamp_at(-1), 9),
        ("pair", timestamp_at(days=14), 9),
        ("single", timestamp_at(), 1),
    ]
    date_range = timestamp_at().date(), timestamp_at(days=13).date()
    fits = trends.fit_lad_trends(
        make_df(spark, rows, READING_SCHEMA), *date_range
    ).collect()
    assert sorted(fit.series for fit in fits) == sorted(points)
    for fit in fits:
        seconds, y = np.array(points[fit.series], dtype=float).T
        x = seconds / 86400
        abs_error = np.abs(y - (fit.intercept + fit.slope_per_day * x)).sum()
        assert fit.n == len(x)
        assert fit.abs_error == pytest.approx(abs_error, abs=1e-2)
        assert abs_error <= least_absolute_error(x, y) + trends.TOLERANCE * len(
            x
        ), fit.series


def reference_segments(levels, offset=0):
    def sum_squared_errors(segment):
        return sum(
            (level - Fraction(sum(segment), len(segment))) ** 2 for level in segment
        )

    splits = [
        (sum_squared_errors(levels[:i]) + sum_squared_errors(levels[i:]), i)
        for i in range(2, len(levels) - 1)
    ]
    if not splits or min(splits)[0] >= sum_squared_errors(levels) / 2:
        return [(offset, len(levels), sum(levels) / len(levels))]
    split_index = min(splits)[1]
    left_segments = reference_segments(levels[:split_index], offset)
    return left_segments + reference_segments(
        levels[split_index:], offset + split_index
    )


def test_level_segments_match_reference(spark):
    rng = Random(8)
    medians = {
        f"s{k}": sorted(rng.choices([0, 1, 2, 9], k=1 + k % 14)) for k in range(150)
    }
    medians["huge"] = [2**62] * 3 + [2**62 + 1] * 3
    rows = [
        (series, timestamp_at(second, days=2 * day), level + deviation)
        for series, levels in medians.items()
        for day, level in enumerate(levels)
        for second, deviation in enumerate([500, -3, 0, 1])
    ]
    expected = [
        (
            series,
            timestamp_at(days=2 * start).date(),
            timestamp_at(days=2 * (start + count - 1)).date(),
            count,
            mean,
        )
        for series, levels in medians.items()
        for start, count, mean in reference_segments(levels)
    ]
    assert_same_rows(
        trends.segment_by_level(make_df(spark, rows, READING_SCHEMA)), expected
    )


def test_tiling_preserves_peer_correlations_and_groups(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    readings_df = archived_readings(spark, data_dir)
    pairs_df = peers.peer_correlations(readings_df, tile_series=3)
    groups_df = peers.correlated_groups(readings_df, tile_series=3)
    assert_matches_sql(pairs_df, patterns.PEER_CORRELATION_SQL, data_dir)
    assert_matches_sql(groups_df, patterns.CORRELATED_GROUPS_SQL, data_dir)


def test_correlation_is_numerically_stable_far_from_series_baseline(spark):
    rows = [
        (f"f_{k}", timestamp_at(hours=-1 - hour - 100 * k), 0)
        for k in (1, 2)
        for hour in range(100)
    ]
    for hour in range(48):
        levels = {"f_0": hour % 3, "f_1": 4294967295 - hour % 3, "f_2": 4294967295}
        rows += [
            (series, timestamp_at(hours=hour), value)
            for series, value in levels.items()
        ]
    pairs_df = peers.peer_correlations(make_df(spark, rows, READING_SCHEMA))
    assert [row[-1] for row in rows_of(pairs_df)] == [pytest.approx(-1), None, None]


def test_period_detection_and_forecast_handle_multi_year_history(spark):
    history_df = spark.range(-100_000, 24).selectExpr(
        "'a' AS series",
        f"timestamp_seconds({int(timestamp_at().timestamp())} + 3600 * id) AS ts",
        "10 * abs(pmod(id, 10) - 5) AS value",
    )
    assert_same_rows(seasons.dominant_periods(history_df), [("a", 10, 1.0)])
    expected = [
        ("a", timestamp_at(hours=hour), 10.0 * abs(hour % 10 - 5)) for hour in range(24)
    ]
    assert_same_rows(seasons.forecast_day(history_df, timestamp_at().date()), expected)
