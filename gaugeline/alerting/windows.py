"""Sliding-window aggregation and alert evaluation for each rule and slot.

Windows are merged from per-slot summaries, never from raw readings, so their cost does not depend
on a series' data volume. Batch and streaming queries both use :func:`judge`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from gaugeline.alerting.rules import BUILT_IN_RULES, RuleBook
from gaugeline.functions.summaries import (
    SUMMARY_COLUMNS,
    SUMMARY_MERGES,
    Merge,
    summary_mean,
)
from gaugeline.operators.blocks import split_groups
from gaugeline.operators.slots import Span
from gaugeline.operators.spread import explode_count
from gaugeline.operators.trailing import ORDERED_LIST, aggregate_trailing_window
from gaugeline.schemas import SUMMARY_SCHEMA

RESULT_SCHEMA = (
    f"rule_id BIGINT, series STRING, slot BIGINT, window_size INT, rule STRING, {SUMMARY_SCHEMA}, "
    "avg_value DOUBLE, status STRING, message STRING"
)

# Each rule fans out to one row per slot summary in the join, so it costs as much as many rows.
_RULE_COST = 128


def expand_rule_slots(rules: DataFrame, span: Span) -> DataFrame:
    """Explode each rule into one row per slot in the span."""
    exploded = explode_count(rules, "rule_id", lit(len(span)), "slot")
    return exploded.withColumn("slot", col("slot") + span.first)


def join_slot_summaries(
    summaries: DataFrame, rules: DataFrame, span: Span
) -> DataFrame:
    """Left-join each rule and slot to its series' summary, setting ``n`` to 0 for empty slots."""
    return (
        expand_rule_slots(rules, span)
        .join(summaries, ["series", "slot"], "left")
        .fillna({"n": 0})
    )


def _join_summaries_to_rules(
    summaries: DataFrame, rules: DataFrame, span: Span, join_hint: str | None
) -> DataFrame:
    """Join each rule to the summaries that fall in any of its windows.

    Only skewed series with very many rules are split across tasks, in blocks of rules.
    """
    windows = rules.select("rule_id", "series", "window_size")
    blocks = split_groups(windows, ["series"], "rule_id", row_cost=_RULE_COST)
    if join_hint:
        blocks = blocks.with_rows(blocks.rows.hint(join_hint))
    return (
        blocks.join_per_group(summaries)
        .rows.where(f"slot <= {span.last} AND slot + window_size > {span.first}")
        .drop("series", "block", "ends_block")
    )


def merge_windows(
    summaries: DataFrame,
    rules: DataFrame,
    span: Span,
    merges: Mapping[str, Merge] = SUMMARY_MERGES,
    join_hint: str | None = None,
) -> DataFrame:
    """Aggregate ``merges`` columns per rule and slot over the trailing ``window_size`` slots."""
    summaries = summaries.select("series", "slot", *merges)
    rule_summaries = _join_summaries_to_rules(summaries, rules, span, join_hint)
    output_slots = expand_rule_slots(rules, span).withColumn("wanted", lit(True))
    df = output_slots.unionByName(rule_summaries, allowMissingColumns=True)
    df = aggregate_trailing_window(
        df, ["rule_id"], "slot", "window_size", merges, has_content="wanted IS NULL"
    )
    return df.where("wanted").drop("wanted")


def window_statistics(
    summaries: DataFrame,
    rules: DataFrame,
    span: Span,
    with_history: bool = False,
    join_hint: str | None = None,
) -> DataFrame:
    """Compute the window summary and mean per rule and slot, optionally listing non-empty slots."""
    merges = dict(SUMMARY_MERGES)
    if with_history:
        summaries = summaries.withColumn("history", struct("slot", *SUMMARY_COLUMNS))
        merges["history"] = ORDERED_LIST
    windows = merge_windows(summaries, rules, span, merges, join_hint)
    return windows.fillna({"n": 0}).select("*", summary_mean())


def full_history(summaries: DataFrame, rules: DataFrame, span: Span) -> DataFrame:
    """Return gap-filled ``history`` per rule and slot: one entry per window slot, oldest first."""

    def build_padding_sql(start: str, end: str) -> str:
        null_fields = ", ".join(
            f"bigint(NULL) AS {name}" for name in SUMMARY_COLUMNS[:-1]
        )
        empty_entry = f"struct({start} + k AS slot, {null_fields}, 0L AS n)"
        return f"transform(array_repeat(0, int({end} - ({start}))), (_, k) -> {empty_entry})"

    def build_gap_start_sql(index: str) -> str:
        return f"coalesce(get(history, {index}).slot, slot - window_size) + 1"

    padded_entry = f"concat({build_padding_sql(build_gap_start_sql('i - 1'), 'entry.slot')}, array(entry))"
    history_sql = f"""
        concat(flatten(transform(history, (entry, i) -> {padded_entry})),
               {build_padding_sql(build_gap_start_sql("size(history) - 1"), "slot + 1")}) AS history
    """
    windows = window_statistics(summaries, rules, span, with_history=True)
    return windows.selectExpr("rule_id", "series", "slot", history_sql)


def with_alert_status(
    windows: DataFrame, rule_book: RuleBook = BUILT_IN_RULES
) -> DataFrame:
    """Add each window's ``status`` ('ok', 'alert' or 'no_data') and ``message`` (null if 'ok')."""
    is_firing = rule_book.dispatch(lambda rule: rule.fires()).cast("boolean")
    status = when(col("n") == 0, "no_data").when(is_firing, "alert").otherwise("ok")
    message = when(col("status") == "no_data", "no data in the window").when(
        col("status") == "alert", rule_book.dispatch(lambda rule: rule.message())
    )
    return windows.withColumn("status", status).withColumn("message", message)


def judge(
    summaries: DataFrame,
    rules: DataFrame,
    span: Span,
    rule_book: RuleBook = BUILT_IN_RULES,
    join_hint: str | None = None,
) -> DataFrame:
    """Evaluate every accepted rule at every slot in the span.

    Returns the columns of ``RESULT_SCHEMA`` plus ``threshold``. Window history is computed only for
    rules that need it. ``join_hint`` tells Spark how to join the rules to the summaries.
    """
    history_rules = RuleBook(
        tuple(rule for rule in rule_book.rules if rule.needs_history)
    )
    summary_rules = RuleBook(
        tuple(rule for rule in rule_book.rules if not rule.needs_history)
    )
    if not history_rules.rules:
        return with_alert_status(
            window_statistics(summaries, rules, span, join_hint=join_hint), rule_book
        )
    needs_history = history_rules.dispatch(lambda _: lit(True)).isNotNull()
    history_windows = window_statistics(
        summaries,
        rules.where(needs_history),
        span,
        with_history=True,
        join_hint=join_hint,
    )
    history_results = with_alert_status(history_windows, history_rules).drop("history")
    summary_results = judge(
        summaries, rules.where(~needs_history), span, summary_rules, join_hint
    )
    return history_results.unionByName(summary_results)
