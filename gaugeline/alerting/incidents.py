"""Derive incidents and status reports from per-rule, per-slot evaluation results.

Every rule has the same number of results, so windows partitioned by rule are not skewed.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    row_number,
)

from gaugeline.alerting.rules import RANGE
from gaugeline.alerting.windows import join_slot_summaries, merge_windows
from gaugeline.functions.series import family_of
from gaugeline.functions.summaries import MAX, MIN
from gaugeline.operators.readings import filter_valid_readings
from gaugeline.operators.slots import Span

STATUS_SCHEMA = (
    "rule_id BIGINT, series STRING, slot BIGINT, status STRING, since_slot BIGINT, n BIGINT, "
    "max_value BIGINT, min_value BIGINT, avg_value DOUBLE"
)
CHANGE_SCHEMA = (
    "rule_id BIGINT, series STRING, slot BIGINT, previous_status STRING, status STRING"
)


def rule_window() -> WindowSpec:
    """Return a window spec partitioned by rule and ordered by slot."""
    return Window.partitionBy("rule_id").orderBy("slot")


def with_status_runs(
    results: DataFrame, prior_state: DataFrame | None = None
) -> DataFrame:
    """Add ``previous_status`` and ``since_slot``, the slot at which the current status began.

    ``prior_state`` is the :func:`latest_status` of earlier results, from which runs are continued.
    ``previous_status`` is null for a rule's very first result.
    """
    if prior_state is None:
        results = results.selectExpr(
            "*", "string(NULL) AS held", "bigint(NULL) AS held_since"
        )
    else:
        prior_status = prior_state.selectExpr(
            "rule_id", "status AS held", "since_slot AS held_since"
        )
        results = results.join(prior_status, "rule_id", "left")
    last_change = F.max(expr("if(status <=> previous_status, NULL, slot)")).over(
        rule_window()
    )
    return (
        results.withColumn(
            "previous_status", coalesce(lag("status").over(rule_window()), "held")
        )
        .withColumn("since_slot", coalesce(last_change, "held_since"))
        .drop("held", "held_since")
    )


def latest_status(status_runs: DataFrame, span: Span) -> DataFrame:
    """Return each rule's latest result from the output of :func:`with_status_runs`."""
    stat_columns = ["n", "max_value", "min_value", "avg_value"]
    latest = status_runs.where(col("slot") == span.last)
    return latest.select(
        "rule_id", "series", "slot", "status", "since_slot", *stat_columns
    )


def status_changes(status_runs: DataFrame) -> DataFrame:
    """Return the status transitions, treating each rule's initial status as 'ok'."""
    changes = status_runs.fillna({"previous_status": "ok"}).where(
        "status != previous_status"
    )
    return changes.select("rule_id", "series", "slot", "previous_status", "status")


def incident_episodes(results: DataFrame, span: Span) -> DataFrame:
    """Return one row per run of consecutive 'alert' or consecutive 'no_data' slots."""
    return (
        with_status_runs(results)
        .where("status != 'ok'")
        .groupBy("rule_id", "series", "status", col("since_slot").alias("first_slot"))
        .agg(F.max("slot").alias("last_slot"), count("*").alias("slots"))
        .withColumn("ongoing", col("last_slot") == span.last)
    )


def top_flapping_rules(results: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` rules that change status most often."""
    sort_order = [desc("changes"), "rule_id"]
    top_rules = (
        with_status_runs(results)
        .groupBy("rule_id", "series")
        .agg(
            expr("count_if(status != previous_status) AS changes"),
            expr("count_if(status = 'alert') AS alert_slots"),
            expr("count_if(status = 'no_data') AS no_data_slots"),
        )
        .where("changes > 0")
        .orderBy(*sort_order)
        .limit(top)
    )
    return top_rules.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def with_silence_flags(summaries: DataFrame, rules: DataFrame, span: Span) -> DataFrame:
    """Compute ``last_seen_slot`` per rule and slot, and flag windows with no data as ``silent``."""
    last_seen = F.max(expr("if(n > 0, slot, NULL)")).over(rule_window())
    rule_slots = join_slot_summaries(summaries, rules, span).withColumn(
        "last_seen_slot", last_seen
    )
    return rule_slots.withColumn(
        "silent", expr("coalesce(slot - last_seen_slot >= window_size, true)")
    )


def family_outages(summaries: DataFrame, rules: DataFrame, span: Span) -> DataFrame:
    """Find slots where a majority (and at least two) of a family's monitored series are silent.

    A series is silent if any of its rules has an empty window, so only the shortest is checked.
    """
    shortest_windows = rules.groupBy("series").agg(
        F.min("rule_id").alias("rule_id"), F.min("window_size").alias("window_size")
    )
    return (
        with_silence_flags(summaries, shortest_windows.select("*", family_of()), span)
        .groupBy("family", "slot")
        .agg(count("*").alias("watched"), count_if("silent").alias("silent"))
        .where("silent >= 2 AND 2 * silent > watched")
    )


def range_evidence(readings: DataFrame, rules: DataFrame, span: Span) -> DataFrame:
    """Return the max and min readings for each range alert. ``readings`` must have a ``slot``."""
    extremes = readings.groupBy("series", "slot").agg(
        expr("max(struct(value, ~seq AS earliness, seq, ts)) AS highest"),
        expr("min(struct(value, seq, ts)) AS lowest"),
    )
    range_rules = rules.where(col("rule") == RANGE.name)
    windows = merge_windows(
        extremes, range_rules, span, {"highest": MAX, "lowest": MIN}
    )
    evidence_exprs = [
        f"{reading}.{field} AS {prefix}_{field}"
        for prefix, reading in (("max", "highest"), ("min", "lowest"))
        for field in ("value", "seq", "ts")
    ]
    evidence = windows.selectExpr(
        "rule_id", "series", "slot", "threshold", *evidence_exprs
    )
    return evidence.where(RANGE.fires()).drop("threshold")


def coverage(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify each series by whether it has readings, rules or both."""
    readings_by_series = filter_valid_readings(feed).groupBy("series")
    readings_by_series = readings_by_series.agg(
        count("*").alias("readings"), F.max("arrived_at").alias("last_arrived_at")
    )
    rule_counts = rules.groupBy("series").agg(count("*").alias("rules"))
    coverage_sql = """CASE WHEN rules = 0 THEN 'unwatched' WHEN readings = 0 THEN 'never_seen'
                   ELSE 'watched' END AS coverage"""
    joined = rule_counts.join(readings_by_series, "series", "full").fillna(
        {"rules": 0, "readings": 0}
    )
    return joined.selectExpr("*", coverage_sql)
