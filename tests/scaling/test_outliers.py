"""Test that outlier detection shuffles typical groups once and stays correct for large groups."""

from random import Random
from statistics import median_low

from gaugeline.analytics.distributions import robust_outliers
from gaugeline.schemas import READING_SCHEMA
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    get_physical_plan,
    count_shuffles,
)


def test_typical_groups_are_shuffled_once(spark):
    rows = [("a", timestamp_at(second), second) for second in range(20)]
    assert (
        count_shuffles(
            get_physical_plan(robust_outliers(make_df(spark, rows, READING_SCHEMA)))
        )
        == 1
    )


def test_groups_of_any_size_match_brute_force(spark, any_blocks):
    rng, rows, expected = Random(3), [], []
    for series, size in {"short": 9, "even": 10, "odd": 11, "busy": 200}.items():
        values = [rng.randrange(9) for _ in range(size - 2)] + [2**63 - 1, -(2**63)]
        series_rows = [
            (series, timestamp_at(second), value) for second, value in enumerate(values)
        ]
        median = median_low(values)
        mad = median_low(abs(value - median) for value in values)
        rows += series_rows
        if size >= 10:
            expected += [
                (*r, median, mad)
                for r in series_rows
                if abs(r[2] - median) > 6 * max(mad, 1)
            ]
    assert_same_rows(robust_outliers(make_df(spark, rows, READING_SCHEMA)), expected)
