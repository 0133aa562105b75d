"""Tests that block-wise recurrences match a sequential pass over the whole series."""

import math
from random import Random

import pytest

from gaugeline.analytics.recurrences import drift_alarms, smooth_exponentially
from gaugeline.schemas import READING_SCHEMA
from gaugeline.session import using_settings
from tests.support import assert_same_rows, timestamp_at, make_df


def example_series() -> dict[str, list[int]]:
    rng = Random(4)
    levels = [0] * 400 + [9] * 90 + [0] * 300 + [-6] * 150
    return {
        "shifting": [level + rng.randrange(6) for level in levels],
        "spiky": [
            rng.choice([3, 4, 5, 6] * 20 + [4294967295, -9999]) for _ in range(700)
        ],
        # A constant offset alarms periodically, so an error in a block's initial sum would persist.
        "stuck": [5] * 800 + [6] * 230 + [4] * 200,
        "slow": [*range(0, 1000, 2), *[800] * 100, *range(999, 0, -2)],
        "huge": [2**62 + rng.randrange(3) + 4 * (i > 250) for i in range(300)]
        + [-(2**63)],
        "single": [7],
    }


@pytest.fixture
def readings(spark):
    rows = [
        (series, timestamp_at(i * i), value)
        for series, values in example_series().items()
        for i, value in enumerate(values)
    ]
    Random(5).shuffle(rows)
    return make_df(spark, rows, READING_SCHEMA)


def test_exponential_smoothing(readings, any_blocks):
    expected = []
    for series, values in example_series().items():
        level = float(values[0])
        for i, value in enumerate(values):
            level = 0.2 * value + 0.8 * level
            expected.append((series, timestamp_at(i * i), value, level))
    assert_same_rows(smooth_exponentially(readings, 0.2), expected)


def test_drift_alarms(readings, any_blocks):
    expected = []
    for series, values in example_series().items():
        q1, median, q3 = (
            sorted(values)[math.ceil(p * len(values)) - 1] for p in (0.25, 0.5, 0.75)
        )
        iqr = max(1, q3 - q1)
        cusum_up = cusum_down = 0
        for i, value in enumerate(values):
            cusum_up = max(0, cusum_up + (value - median) - iqr / 2)
            cusum_down = max(0, cusum_down + (median - value) - iqr / 2)
            if max(cusum_up, cusum_down) > 5 * iqr:
                expected.append(
                    (
                        series,
                        timestamp_at(i * i),
                        "up" if cusum_up > cusum_down else "down",
                        max(cusum_up, cusum_down),
                    )
                )
                cusum_up = cusum_down = 0
    assert {row[0] for row in expected} == set(example_series()) - {"single"}
    assert_same_rows(drift_alarms(readings), expected)


def test_drift_alarms_are_invariant_to_arrow_batch_size_and_large_offset(
    spark, readings, any_blocks
):
    readings = readings.where(f"value < {2**62}")
    expected = drift_alarms(readings).toArrow()
    shifted_df = readings.withColumn("value", readings.value + 2**62)
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(drift_alarms(shifted_df), expected)


def test_drift_alarms_are_unchanged_by_aqe_broadcast_join(spark, readings, any_blocks):
    expected = drift_alarms(readings).toArrow()
    aqe_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "100m",
    }
    with using_settings(spark, aqe_broadcast_conf):
        assert_same_rows(drift_alarms(readings), expected)
