"""Small test cases with hand-calculated expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from gaugeline.analytics import quality
from gaugeline.analytics.rollups import calendar_statistics
from gaugeline.models import classifiers, trends
from gaugeline.operators.blocks import BLOCK_ROWS_SETTING
from gaugeline.plans.catalog import all_queries
from gaugeline.schemas import READING_SCHEMA, SUMMARY_SCHEMA, TABLE_SCHEMAS
from gaugeline.session import using_settings
from gaugeline.sources.datasets import table_path
from tests.support import (
    FIRST_SLOT,
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    make_df,
)

DAY = date(2025, 1, 1)
HOUR_US = 3_600_000_000


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a query on given tables, prepending a 1-based ID to each input row."""

    def run_query(name, **tables):
        data_dir = tmp_path_factory.mktemp("case")
        for table, schema in TABLE_SCHEMAS.items():
            rows = [
                (row_id, *row) for row_id, row in enumerate(tables.get(table, []), 1)
            ]
            pq.write_table(make_arrow_table(rows, schema), table_path(data_dir, table))
        return all_queries()[name](spark, str(data_dir))

    return run_query


def hourly(series, values, first=0):
    return [
        (series, timestamp_at(hours=hour), value)
        for hour, value in enumerate(values, first)
    ]


def test_availability_uses_fallback_interval_for_sparse_sensors(spark):
    rows = hourly("roof_1", [1] * 10) + hourly("roof_1", [1] * 10, first=14)
    rows += [
        (name, timestamp_at(1800 * i), 1) for name in ("pump", "fan") for i in range(48)
    ]
    rows += [
        ("roof_2", timestamp_at(hours=12), 1),
        ("lone", timestamp_at(hours=1), 1),
        ("lone", timestamp_at(hours=23), 1),
    ]
    assert_same_rows(
        quality.availability(make_df(spark, rows, READING_SCHEMA), DAY, DAY),
        [
            ("roof_1", HOUR_US, 1, 5 * HOUR_US // 2, 1 - 2.5 / 24),
            ("roof_2", HOUR_US, 2, 19 * HOUR_US, 1 - 19 / 24),
            ("lone", HOUR_US // 2, 1, 83 * HOUR_US // 4, 1 - 20.75 / 24),
            *((name, HOUR_US // 2, 0, 0, 1.0) for name in ("pump", "fan")),
        ],
    )


def test_error_code_must_be_outlier_in_two_families(run):
    normal_values = [10, 11, 12] * 10
    rows = hourly("a_1", [*normal_values, -9999, 777]) + hourly(
        "a_2", [*normal_values, -9999, 777]
    )
    rows += hourly("b", [*normal_values, -9999, -9999]) + hourly("cold", [-9999] * 5)
    assert_same_rows(
        run("error_code_census", archive_readings=rows), [(-9999, 4, 3, 2)]
    )


def test_invalid_timestamps_are_repaired_using_median_lag(run):
    rows = [
        ("a", timestamp_at(second - lag), 1, timestamp_at(second))
        for second, lag in ((10, 2), (20, 3), (30, 9))
    ]
    rows += [
        ("a", timestamp_at(days=-9000), 5, timestamp_at(40)),
        ("a", None, None, timestamp_at(50)),
        ("b", None, 6, timestamp_at(60)),
    ]
    expected = [
        (4, "a", timestamp_at(days=-9000), 5, timestamp_at(37)),
        (6, "b", None, 6, timestamp_at(60)),
    ]
    assert_same_rows(run("clock_repairs", live_readings=rows), expected)


def test_name_variants_map_to_most_frequent_spelling(run):
    rows = hourly("Pump", [1, 2, 3]) + hourly("pump ", [1]) + hourly("pumps", [1])
    assert_same_rows(
        run("series_name_variants", archive_readings=rows), [("pump ", 1, "Pump", 3)]
    )


def test_time_range_includes_start_and_excludes_end(run):
    rows = hourly("a", [5, 1, 9, 4]) + [("a", timestamp_at(hours=1), 3)]
    bounds = [(0, 3), (1, 2), (3, 1), (0.5, 9)]
    requests = [
        ("a", timestamp_at(hours=start), timestamp_at(hours=end))
        for start, end in bounds
    ] + [("A", timestamp_at(), timestamp_at(hours=9))]
    assert_same_rows(
        run("range_request_stats", archive_readings=rows, range_requests=requests),
        [
            (1, "a", 3, 3, 9, 17 / 3, 5, 9),
            (2, "a", 1, 3, 3, 3.0, 3, 3),
            (3, "a", 0, *[None] * 5),
            (4, "a", 3, 3, 9, 16 / 3, 3, 4),
            (5, "A", 0, *[None] * 5),
        ],
    )


def test_daily_integral_caps_forward_fill_at_two_hours_and_splits_at_midnight(run):
    rows = [
        ("a", timestamp_at(hours=18), 10),
        ("a", timestamp_at(hours=23), 4),
        ("a", timestamp_at(hours=23.5), 2),
    ]
    expected = [
        ("a", DAY, 10800.0, 23.0, 23 / 3),
        ("a", date(2025, 1, 2), 5400.0, 3.0, 2.0),
    ]
    assert_same_rows(run("daily_integral", archive_readings=rows), expected)


def test_suggested_threshold_allows_five_percent_alert_rate(run):
    rows = [
        ("a", timestamp_at(), value, timestamp_at(30 * slot))
        for slot in range(20)
        for value in (0, slot)
    ]
    rules = [
        ("a", 1, "range", None),
        ("a", 1, "low_avg", None),
        ("mute", 1, "range", None),
    ]
    assert_same_rows(
        run("suggest_thresholds", live_readings=rows, window_rules=rules),
        [
            (1, "range", 20, 12, 18.0),
            (2, "low_avg", 20, 6, 0.5),
            (3, "range", 0, 0, None),
        ],
    )


def test_scorecard_uses_latest_non_null_fault_label(run):
    rows = [
        ("a", timestamp_at(days=day, hours=5), value)
        for day, value in enumerate([1, 1, 9, 9, 1])
    ]
    labels = [(1, False), (1, True), (1, None), (2, False), (3, True), (4, False)]
    scorecard_df = run(
        "rule_scorecard",
        archive_readings=rows,
        window_rules=[
            ("a", 1, "low_avg", None),
            ("b", 1, "range", None),
            ("a", 1, None, None),
        ],
        fault_labels=[("a", date(2025, 1, day), faulty) for day, faulty in labels],
    )
    expected = [
        (1, "a", "low_avg", 1, 1, 1, 1, 0.5, 0.5),
        (2, "b", "range", *[0] * 4, None, None),
    ]
    assert_same_rows(scorecard_df, expected)


def test_quality_checks_apply_only_to_rows_passing_earlier_checks(run):
    def make_minute_readings(series, values):
        return [
            (series, timestamp_at(60 * minute), value)
            for minute, value in enumerate(values)
        ]

    rows = [row for n in range(10) for row in make_minute_readings(f"ok_{n}", [0] * 9)]
    rows += make_minute_readings("a", [5, 6] * 10 + [7] * 4 + [-9999] + [7] * 4 + [40])
    rows += make_minute_readings("b", [1, 2] * 10 + [-9999]) + [
        ("b", timestamp_at(days=-9000), 1)
    ]
    results_df = run("clean_archive", archive_readings=rows)
    expected = [
        ("a", timestamp_at(60 * minute), "stuck")
        for minute in (21, 22, 23, 25, 26, 27, 28)
    ]
    expected += [
        ("a", timestamp_at(1440), "error_code"),
        ("b", timestamp_at(1200), "error_code"),
    ]
    expected += [
        ("a", timestamp_at(1740), "outlier"),
        ("b", timestamp_at(days=-9000), "broken_clock"),
    ]
    assert_same_rows(results_df.where("quality != 'good'").drop("value"), expected)
    assert results_df.count() == len(rows)


LARGE_VALUE_FEED = [
    ("a", timestamp_at(30 * slot), 2**62 + delta, timestamp_at(30 * slot))
    for slot in range(3)
    for delta in (0, 1, 4 * slot)
]
LARGE_VALUE_TABLES = {
    "live_readings": LARGE_VALUE_FEED,
    "archive_readings": [
        ("a", timestamp_at(i), row[2]) for i, row in enumerate(LARGE_VALUE_FEED)
    ],
    "window_rules": [
        ("a", 2, "range", None),
        ("a", 3, "rising", None),
        ("a", 2, "low_avg", None),
    ],
}


def test_range_alert_is_unaffected_by_large_offset_and_prunes_sum(run):
    alerts_df = run("range_alert", **LARGE_VALUE_TABLES)
    expected = zip(range(FIRST_SLOT, FIRST_SLOT + 3), ["ok", "ok", "alert"])
    assert_same_rows(alerts_df.select("slot", "status"), expected)
    assert "sum_value" not in alerts_df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "name",
    """window_extrema custom_rule_dispatch latest_status alert_episodes flapping_rules
       threshold_sweep suggest_thresholds late_data_status_diff alert_backtest
       alert_early_warning""".split(),
)
def test_queries_without_sum_output_do_not_overflow(run, name):
    run(name, **LARGE_VALUE_TABLES).collect()


@pytest.mark.parametrize("name", ["slot_summary", "batch_stats"])
def test_queries_with_sum_output_raise_on_int64_overflow(run, name):
    with pytest.raises((PySparkException, Py4JJavaError), match="ARITHMETIC_OVERFLOW"):
        run(name, **LARGE_VALUE_TABLES).collect()


def test_shape_classifier_supports_more_than_100_classes(spark):
    rows = [
        row
        for n in range(101)
        for row in hourly(f"s{n}", [i * n % 13 for i in range(30)])
    ]
    labels_df = make_df(
        spark,
        [(f"s{n}", f"k{n}", False) for n in range(101)],
        TABLE_SCHEMAS["shape_labels"],
    )
    predictions_df = classifiers.classify_shapes(
        make_df(spark, rows, READING_SCHEMA), labels_df
    )
    assert predictions_df.where("predicted_shape IS NOT NULL").count() == 101


def test_lad_trend_is_independent_of_block_size(spark):
    readings_df = make_df(
        spark,
        [("a", timestamp_at(60 * i), i // 9 + i * 7 % 5) for i in range(900)],
        READING_SCHEMA,
    )
    expected_df = trends.fit_lad_trends(readings_df, DAY, DAY)
    with using_settings(spark, {BLOCK_ROWS_SETTING: "8"}):
        assert_same_rows(trends.fit_lad_trends(readings_df, DAY, DAY), expected_df)


def test_calendar_statistics_include_hourly_summaries(spark):
    readings_df = make_df(spark, [("a", timestamp_at(60), 4)], READING_SCHEMA)
    schema = f"series STRING, hour_start TIMESTAMP, {SUMMARY_SCHEMA}"
    summaries_df = make_df(spark, [("a", timestamp_at(), 9, 1, 16, 3)], schema)
    expected_merged = [
        (grain, "a", timestamp_at(), 9, 1, 20, 4, 5.0) for grain in ("hour", "year")
    ]
    assert_same_rows(
        calendar_statistics(readings_df, ["minute", "hour", "year"], summaries_df),
        [("minute", "a", timestamp_at(60), 4, 4, 4, 1, 4.0), *expected_merged],
    )
