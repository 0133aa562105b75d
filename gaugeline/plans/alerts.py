"""Sliding window queries for alert rules over the live feed, with one row per rule and slot."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.alerting.incidents import with_silence_flags
from gaugeline.alerting.rules import (
    BUILT_IN_RULES,
    LOW_AVG,
    RANGE,
    RISING,
    RuleBook,
    validate_rules,
    store_rules,
)
from gaugeline.alerting.windows import (
    full_history,
    judge,
    join_slot_summaries,
    window_statistics,
)
from gaugeline.functions.summaries import SUMMARY_COLUMNS
from gaugeline.plans.inputs import (
    RESULTS_SQL,
    RULES_SQL,
    SLOTS_SQL,
    SUMMARY_AGGREGATES_SQL,
    MonitoredFeed,
    rule_evaluation_sql,
)
from gaugeline.sources.scratch import new_workspace

_KEY = ("rule_id", "series", "slot")
_WINDOWS = f"{SLOTS_SQL}, {RULES_SQL}, windows AS ({rule_evaluation_sql('arrived', 'watching')})"


def rules_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each configured series to its summary for every slot, including empty slots."""
    feed = MonitoredFeed(spark, data_dir, returns_sums=True)
    joined = join_slot_summaries(feed.summaries, feed.windows(), feed.span)
    return joined.select("rule_id", "series", "window_size", "slot", *SUMMARY_COLUMNS)


RULES_JOIN_SQL = f"""
    WITH {SLOTS_SQL}, {RULES_SQL}
    SELECT rule_id, series, window_size, slot, {SUMMARY_AGGREGATES_SQL}
    FROM watching JOIN slots ON true LEFT JOIN arrived USING (series, slot) GROUP BY ALL
"""


def window_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered summaries of all slots in each rule's window."""
    feed = MonitoredFeed(spark, data_dir, returns_sums=True)
    return full_history(feed.summaries, feed.windows(), feed.span)


WINDOW_HISTORY_SQL = f"""
    WITH {SLOTS_SQL}, {RULES_SQL},
    members AS (
        SELECT rule_id, series, s.slot AS window_end,
            unnest(generate_series(s.slot - window_size + 1, s.slot)) AS slot
        FROM watching JOIN slots s ON true),
    entries AS (
        SELECT rule_id, series, window_end, slot, {SUMMARY_AGGREGATES_SQL}
        FROM members LEFT JOIN arrived USING (series, slot) GROUP BY ALL)
    SELECT rule_id, series, window_end AS slot,
        list(struct_pack(e.slot, max_value, min_value, sum_value, n) ORDER BY e.slot) AS history
    FROM entries e GROUP BY rule_id, series, window_end
"""


def window_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum value in each rule's window."""
    feed = MonitoredFeed(spark, data_dir)
    windows = window_statistics(feed.summaries, feed.windows(), feed.span)
    return windows.select(*_KEY, "max_value", "min_value")


WINDOW_EXTREMA_SQL = f"""
    WITH {_WINDOWS} SELECT rule_id, series, slot, max_value, min_value FROM windows
"""


def window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each rule's window, weighting all readings equally."""
    feed = MonitoredFeed(spark, data_dir, returns_sums=True)
    windows = window_statistics(feed.summaries, feed.windows(), feed.span)
    return windows.select(*_KEY, "sum_value", "n", "avg_value")


WINDOW_MEAN_SQL = f"""
    WITH {_WINDOWS} SELECT rule_id, series, slot, sum_value, n, avg_value FROM windows
"""


def rule_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rule at every slot, dispatching on the rule name."""
    results = MonitoredFeed(spark, data_dir, returns_sums=True).results()
    return results.select(
        *_KEY, "window_size", "rule", *SUMMARY_COLUMNS, "avg_value", "status"
    )


RULE_DISPATCH_SQL = f"WITH {RESULTS_SQL} SELECT * EXCLUDE (threshold) FROM results"


def range_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag windows where a series' range (max - min) exceeds its threshold."""
    results = MonitoredFeed(spark, data_dir, RuleBook((RANGE,))).results(
        "rule = 'range'"
    )
    return results.select(*_KEY, "max_value", "min_value", "status")


RANGE_ALERT_SQL = f"""
    WITH {RESULTS_SQL}
    SELECT rule_id, series, slot, max_value, min_value, status FROM results WHERE rule = 'range'
"""


def low_avg_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag windows where a series' average falls below its threshold."""
    feed = MonitoredFeed(spark, data_dir, RuleBook((LOW_AVG,)), returns_sums=True)
    results = feed.results("rule = 'low_avg'")
    return results.select(*_KEY, "sum_value", "n", "avg_value", "status")


LOW_AVG_ALERT_SQL = f"""
    WITH {RESULTS_SQL}
    SELECT rule_id, series, slot, sum_value, n, avg_value, status
    FROM results WHERE rule = 'low_avg'
"""


def no_data_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows where a monitored series has no readings."""
    feed = MonitoredFeed(spark, data_dir)
    windows = with_silence_flags(feed.summaries, feed.windows(), feed.span)
    return windows.where("silent").select(*_KEY, "last_seen_slot")


NO_DATA_ALERT_SQL = f"""
    WITH {_WINDOWS}
    SELECT rule_id, series, slot,
        (SELECT max(a.slot) FROM arrived a WHERE a.series = w.series AND a.slot < w.slot)
            AS last_seen_slot
    FROM windows w WHERE n = 0
"""


def custom_rule_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the order-sensitive 'rising' rule and evaluate it alongside the built-in rules."""
    feed = MonitoredFeed(spark, data_dir, BUILT_IN_RULES.register(RISING))
    report_path = f"{new_workspace(spark, 'dispatch')}/rules"
    rules = store_rules(validate_rules(feed.configured, feed.book), report_path)
    results = judge(feed.summaries, rules, feed.span, feed.book)
    return results.select("rule_id", "series", "rule", "slot", "status")


CUSTOM_RULE_DISPATCH_SQL = f"""
    WITH {RESULTS_SQL},
    maxima AS (SELECT series, slot, max(value) AS top FROM arrived GROUP BY ALL),
    rising AS (
        SELECT rule_id, r.series, rule, s.slot,
            list(top ORDER BY m.slot) FILTER (top IS NOT NULL) AS tops
        FROM watching r JOIN slots s ON true LEFT JOIN maxima m
            ON m.series = r.series AND m.slot <= s.slot AND m.slot > s.slot - window_size
        WHERE rule = 'rising' GROUP BY ALL)
    SELECT rule_id, series, rule, slot, status FROM results
    UNION ALL
    SELECT rule_id, series, rule, slot,
        CASE WHEN tops IS NULL THEN 'no_data'
             WHEN len(tops) >= 3 AND tops = list_sort(list_distinct(tops)) THEN 'alert'
             ELSE 'ok' END
    FROM rising
"""
