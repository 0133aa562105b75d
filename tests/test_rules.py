"""Tests for alert rules and their windows, using hand-computed expected results."""

import pytest
from pyspark.sql.functions import col, expr, lit

from gaugeline.alerting.rules import (
    BUILT_IN_RULES,
    RANGE,
    RISING,
    Rule,
    accepted_rules,
    parse_rule_lines,
)
from gaugeline.alerting.windows import full_history, judge
from gaugeline.operators.slots import (
    Span,
    arrival_span,
    count_per_slot,
    slot_summaries,
    with_running_total,
)
from tests.support import FIRST_SLOT, assert_same_rows, timestamp_at, make_df, rows_of

READINGS = {
    "seriesA": [(0, 1), (29, 8), (30, 9), (150, -4), (151, 4)],
    "seriesB": [(31, 3), (32, 3), (60, 1), (61, 1), (62, 1), (63, 1), (90, 8)],
    "seriesC": [(5, 100)],
    "climber": [(0, 1), (60, 2), (90, 3), (120, 3)],
    "extreme": [(0, 2**63 - 1), (1, -(2**63))],
}
SPAN = Span(FIRST_SLOT, FIRST_SLOT + 6)


@pytest.fixture
def summaries(spark):
    rows = [
        (name, timestamp_at(s), value)
        for name, points in READINGS.items()
        for s, value in points
    ]
    return slot_summaries(
        make_df(spark, rows, "series STRING, arrived_at TIMESTAMP, value BIGINT")
    )


def parse(spark, *lines, book=BUILT_IN_RULES):
    return parse_rule_lines(
        make_df(spark, enumerate(lines, 1), "line_no BIGINT, line STRING"), book
    )


def get_rule_statuses(spark, summaries, line, book=BUILT_IN_RULES):
    results_df = judge(
        summaries, accepted_rules(parse(spark, line, book=book)), SPAN, book
    )
    return [row.status for row in results_df.orderBy("slot").collect()]


def test_parses_rule_lines(spark):
    lines = [
        "a,2,seriesA_alert",
        " b c,03,low_avg, -1.5\r",
        "",
        "d, 4 ",
        "e,0",
        "e,2,other",
        "#",
    ]
    rejected_fields = (False, None, None, None, None)
    assert_same_rows(
        parse(spark, *lines).drop("reason"),
        [
            (1, True, "a", 2, "range", 7.0),
            (2, True, "b c", 3, "low_avg", -1.5),
            (4, True, "d", 4, None, None),
            *((line_no, *rejected_fields) for line_no in (5, 6, 7)),
        ],
    )


def test_windows_use_strict_thresholds_and_weighted_means_and_count_empty_slots(
    spark, summaries
):
    rules_df = accepted_rules(
        parse(spark, "seriesA,2,seriesA_alert", "seriesB,3,seriesB_alert")
    )
    results_df = judge(summaries, rules_df, SPAN)
    columns = [
        f"slot - {FIRST_SLOT}",
        "max_value",
        "min_value",
        "sum_value",
        "n",
        "status",
    ]
    assert rows_of(results_df.selectExpr("series", *columns)) == [
        ("seriesA", 0, 8, 1, 9, 2, "ok"),
        ("seriesA", 1, 9, 1, 18, 3, "alert"),
        ("seriesA", 2, 9, 9, 9, 1, "ok"),
        ("seriesA", 3, None, None, None, 0, "no_data"),
        ("seriesA", 4, None, None, None, 0, "no_data"),
        ("seriesA", 5, 4, -4, 0, 2, "alert"),
        ("seriesA", 6, 4, -4, 0, 2, "alert"),
        ("seriesB", 0, None, None, None, 0, "no_data"),
        ("seriesB", 1, 3, 3, 6, 2, "ok"),
        ("seriesB", 2, 3, 1, 10, 6, "alert"),
        ("seriesB", 3, 8, 1, 18, 7, "alert"),
        ("seriesB", 4, 8, 1, 12, 5, "alert"),
        ("seriesB", 5, 8, 8, 8, 1, "ok"),
        ("seriesB", 6, None, None, None, 0, "no_data"),
    ]
    assert results_df.where("(message IS NULL) != (status = 'ok')").isEmpty()


def test_history_has_an_entry_for_every_slot(spark, summaries):
    histories_df = full_history(
        summaries, accepted_rules(parse(spark, "seriesB,3")), SPAN
    )
    [(history,)] = rows_of(
        histories_df.where(col("slot") == FIRST_SLOT + 2).select("history")
    )
    assert history == (
        (FIRST_SLOT, None, None, None, 0),
        (FIRST_SLOT + 1, 3, 3, 6, 2),
        (FIRST_SLOT + 2, 1, 1, 4, 4),
    )


def test_max_length_window_cost_is_bounded_by_data_size(spark, summaries):
    assert (
        get_rule_statuses(spark, summaries, "seriesA,2147483647,range,8")
        == ["ok"] * 5 + ["alert"] * 2
    )


def test_empty_feed_produces_no_rule_results(spark):
    feed_df = make_df(spark, [], "series STRING, arrived_at TIMESTAMP, value BIGINT")
    rules_df = accepted_rules(parse(spark, "seriesA,2"))
    assert (
        judge(
            slot_summaries(feed_df), rules_df.repartition(2), arrival_span(feed_df)
        ).collect()
        == []
    )


def test_range_exceeding_64_bits_triggers_alert(spark, summaries):
    assert get_rule_statuses(spark, summaries, "extreme,1,range")[0] == "alert"


def test_rising_rule_skips_empty_slots_and_requires_strict_increase(spark, summaries):
    statuses = get_rule_statuses(
        spark, summaries, "climber,4,rising", BUILT_IN_RULES.register(RISING)
    )
    assert statuses == ["ok", "ok", "ok", "alert", "ok", "ok", "ok"]


def test_registered_rule_uses_default_threshold(spark, summaries):
    high_rule = Rule(
        "high", lambda: expr("max_value > threshold"), lambda: lit("high"), 8
    )
    statuses = get_rule_statuses(
        spark, summaries, "seriesA,1,high", BUILT_IN_RULES.register(high_rule)
    )
    assert statuses[:3] == ["ok", "alert", "no_data"]
    assert not parse(spark, "seriesA,1,high").first().accepted


def test_registering_duplicate_rule_name_raises():
    with pytest.raises(ValueError, match="already registered"):
        BUILT_IN_RULES.register(RANGE)


def test_running_total_accumulates_over_long_span(spark):
    span = Span(-5, 30_000)
    alternate_slots_df = spark.range(-5, 30_001, 2).selectExpr("id AS slot", "3L AS n")
    counts_df = count_per_slot(alternate_slots_df, span, "n")
    totals_df = with_running_total(counts_df, span, carried=100).select(
        "slot", "running_total"
    )
    assert_same_rows(
        totals_df, [(s, 100 + 3 * ((s + 7) // 2)) for s in range(-5, 30_001)]
    )
