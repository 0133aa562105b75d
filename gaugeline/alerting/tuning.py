"""Threshold tuning, backtesting, and event-time versus arrival-time comparison for alert rules."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    floor,
    inline,
    lag,
    row_number,
    when,
)

from gaugeline.alerting.incidents import rule_window
from gaugeline.alerting.rules import BUILT_IN_RULES, RuleBook, value_range
from gaugeline.alerting.windows import judge
from gaugeline.functions.time import HOUR, date_of_day, period_of
from gaugeline.operators.salting import salted_join
from gaugeline.operators.slots import Span, arrival_span, slot_summaries

HAS_THRESHOLD = "rule IN ('range', 'low_avg')"

# range fires above its threshold and low_avg below. Multiplying by this sign makes both fire above.
DIRECTION = "if(rule = 'range', 1, -1)"


def severity() -> Column:
    """Return the metric compared with the threshold times ``DIRECTION``; null for empty windows."""
    return when(col("rule") == "range", value_range()).otherwise(-col("avg_value"))


def sweep_thresholds(results: DataFrame, candidates: Sequence[int]) -> DataFrame:
    """Count alerting slots and episodes (consecutive alerts) per rule and candidate threshold.

    All candidates are aggregated in a single pass, without duplicating rows per candidate.
    """

    def build_counts_sql(candidate: int) -> str:
        threshold = f"{DIRECTION} * {candidate}"
        is_alert = f"severity > {threshold}"
        was_alert = f"coalesce(previous > {threshold}, false)"
        return f"""struct({candidate} AS candidate, count_if({is_alert}) AS alert_slots,
                          count_if({is_alert} AND NOT {was_alert}) AS episodes)"""

    return (
        results.where(HAS_THRESHOLD)
        .withColumn("severity", severity())
        .withColumn("previous", lag("severity").over(rule_window()))
        .groupBy("rule_id", "rule")
        .agg(expr(f"array({', '.join(map(build_counts_sql, candidates))}) AS tallies"))
        .select("rule_id", "rule", inline("tallies"))
    )


def suggest_thresholds(results: DataFrame, windows_per_alert: int = 20) -> DataFrame:
    """Find each rule's tightest threshold with an alert rate at most ``1 / windows_per_alert``."""
    by_rule = Window.partitionBy("rule_id")
    ranked = (
        results.where(HAS_THRESHOLD)
        .withColumn("severity", severity())
        .withColumn(
            "place", row_number().over(by_rule.orderBy(desc_nulls_last("severity")))
        )
        .withColumn("windows", count("severity").over(by_rule))
    )
    threshold_sql = (
        f"if(place = windows div {windows_per_alert} + 1, {DIRECTION} * severity, NULL)"
    )
    return ranked.groupBy("rule_id", "rule", "windows").agg(
        expr("count_if(status = 'alert') AS alert_slots"),
        expr(f"max({threshold_sql}) AS suggested"),
    )


def backtest(
    readings: DataFrame,
    rules: DataFrame,
    first_day: date,
    last_day: date,
    rule_book: RuleBook = BUILT_IN_RULES,
) -> DataFrame:
    """Evaluate rules on historical readings in hourly slots and return daily counts by status."""
    span = Span(period_of(first_day, HOUR), period_of(last_day, HOUR) + 23)
    results = judge(
        slot_summaries(readings, by="ts", seconds=HOUR, wide=True),
        rules,
        span,
        rule_book,
    )
    day = date_of_day(floor(col("slot") / 24)).alias("reading_date")
    status_counts = (
        expr(f"count_if(status = '{status}') AS {status}_slots")
        for status in ("ok", "alert", "no_data")
    )
    return results.groupBy("rule_id", "series", day).agg(*status_counts)


def score_backtest(
    rules: DataFrame, daily_results: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute each threshold rule's confusion matrix, precision and recall against ``faulty``."""
    labelled = salted_join(
        daily_results, labels, ["series", "reading_date"], spread_by="rule_id"
    )
    outcomes = {
        "caught": "faulty AND alert_slots > 0",
        "missed": "faulty AND alert_slots = 0",
        "false_alarms": "NOT faulty AND alert_slots > 0",
        "quiet": "NOT faulty AND alert_slots = 0",
    }
    return (
        rules.where(HAS_THRESHOLD)
        .join(labelled.drop("series"), "rule_id", "left")
        .groupBy("rule_id", "series", "rule")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in outcomes.items()
            )
        )
        .selectExpr(
            "*",
            "try_divide(caught, caught + false_alarms) AS alert_precision",
            "try_divide(caught, caught + missed) AS alert_recall",
        )
    )


def compare_event_and_arrival_time(
    feed: DataFrame, rules: DataFrame, rule_book: RuleBook = BUILT_IN_RULES
) -> DataFrame:
    """Return the results whose status differs between event-time and arrival-time evaluation."""
    span = arrival_span(feed)
    by_arrival = judge(
        slot_summaries(feed, by="arrived_at", wide=True), rules, span, rule_book
    )
    by_event = judge(slot_summaries(feed, by="ts", wide=True), rules, span, rule_book)
    return (
        by_arrival.selectExpr("rule_id", "series", "slot", "status AS arrival_status")
        .join(
            by_event.selectExpr("rule_id", "slot", "status AS event_status").hint(
                "merge"
            ),
            ["rule_id", "slot"],
        )
        .where("arrival_status != event_status")
        .select("rule_id", "series", "slot", "arrival_status", "event_status")
    )
