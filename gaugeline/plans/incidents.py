"""Queries on rule evaluation results: incidents, flapping, coverage and threshold tuning."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.alerting import incidents, tuning
from gaugeline.alerting.rules import (
    accepted_rules,
    validate_rules,
    filter_windowed_rules,
)
from gaugeline.models.classifiers import latest_verdicts
from gaugeline.operators.slots import assign_slots
from gaugeline.plans.inputs import (
    FAMILY_SQL,
    READINGS_SQL,
    REPORTING_DAYS,
    RESULTS_SQL,
    RULES_SQL,
    SLOTS_SQL,
    MonitoredFeed,
    archived_readings,
    rule_evaluation_sql,
)
from gaugeline.sources.datasets import read_table

CANDIDATE_THRESHOLDS = [1, 2, 3, 5, 7, 10, 20, 50]


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_rules(validate_rules(read_table(spark, data_dir, "window_rules")))


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's latest result and the slot in which its current status began."""
    monitored_feed = MonitoredFeed(spark, data_dir)
    return incidents.latest_status(
        incidents.with_status_runs(monitored_feed.results()), monitored_feed.span
    )


LATEST_STATUS_SQL = f"""
    WITH {RESULTS_SQL}
    SELECT rule_id, series, slot, status,
        (SELECT coalesce(max(e.slot) FILTER (e.status != r.status) + 1, min(e.slot))
         FROM results e WHERE e.rule_id = r.rule_id) AS since_slot,
        n, max_value, min_value, avg_value
    FROM results r WHERE slot = (SELECT max(slot) FROM slots)
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts into incidents with a start, end and duration."""
    monitored_feed = MonitoredFeed(spark, data_dir)
    return incidents.incident_episodes(monitored_feed.results(), monitored_feed.span)


ALERT_EPISODES_SQL = f"""
    WITH {RESULTS_SQL},
    runs AS (
        SELECT *, slot - row_number() OVER (PARTITION BY rule_id, status ORDER BY slot) AS run
        FROM results WHERE status != 'ok')
    SELECT rule_id, series, status, min(slot) AS first_slot, max(slot) AS last_slot,
        count(*) AS slots, max(slot) = (SELECT max(s.slot) FROM slots s) AS ongoing
    FROM runs GROUP BY rule_id, series, status, run
"""


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum raw readings that triggered each range alert."""
    monitored_feed = MonitoredFeed(spark, data_dir)
    return incidents.range_evidence(
        assign_slots(monitored_feed.feed), monitored_feed.rules(), monitored_feed.span
    )


ALERT_EVIDENCE_SQL = f"""
    WITH {RESULTS_SQL},
    culprits AS (
        SELECT rule_id, r.series, r.slot, max_value, min_value,
            min(seq) FILTER (value = max_value) AS max_seq,
            min(seq) FILTER (value = min_value) AS min_seq
        FROM results r JOIN arrived a
            ON a.series = r.series AND a.slot <= r.slot AND a.slot > r.slot - window_size
        WHERE rule = 'range' AND status = 'alert' GROUP BY ALL)
    SELECT rule_id, c.series, c.slot, max_value, max_seq, high.ts AS max_ts,
        min_value, min_seq, low.ts AS min_ts
    FROM culprits c JOIN feed high ON high.seq = max_seq JOIN feed low ON low.seq = min_seq
"""


def flapping_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 rules ranked by number of status changes."""
    return incidents.top_flapping_rules(
        MonitoredFeed(spark, data_dir).results(), top=50
    )


FLAPPING_RULES_SQL = f"""
    WITH {RESULTS_SQL},
    tallies AS (
        SELECT rule_id, series, count(*) FILTER (status != previous) AS changes,
            count(*) FILTER (status = 'alert') AS alert_slots,
            count(*) FILTER (status = 'no_data') AS no_data_slots
        FROM (SELECT *, lag(status) OVER (PARTITION BY rule_id ORDER BY slot) AS previous
              FROM results)
        GROUP BY ALL)
    SELECT (row_number() OVER (ORDER BY changes DESC, rule_id))::INT AS place, *
    FROM tallies WHERE changes > 0 QUALIFY place <= 50
"""


def family_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots where most sensors in a family have no data.

    This distinguishes site outages from individual sensor failures.
    """
    monitored_feed = MonitoredFeed(spark, data_dir)
    return incidents.family_outages(
        monitored_feed.summaries, monitored_feed.windows(), monitored_feed.span
    )


FAMILY_OUTAGES_SQL = f"""
    WITH {SLOTS_SQL}, {RULES_SQL}, windows AS ({rule_evaluation_sql("arrived", "watching")})
    SELECT {FAMILY_SQL} AS family, slot, count(DISTINCT series) AS watched,
        count(DISTINCT series) FILTER (n = 0) AS silent
    FROM windows GROUP BY ALL HAVING silent >= 2 AND silent > watched / 2
"""


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule coverage per series, flagging unmonitored sensors and rules with no readings."""
    rules = filter_windowed_rules(read_table(spark, data_dir, "window_rules"))
    return incidents.coverage(read_table(spark, data_dir, "live_readings"), rules)


RULE_COVERAGE_SQL = f"""
    WITH {SLOTS_SQL}, {RULES_SQL},
    mentions AS (
        SELECT series, rule_id FROM watching
        UNION ALL BY NAME SELECT series, arrived_at FROM arrived)
    SELECT series, count(rule_id) AS rules, count(arrived_at) AS readings,
        max(arrived_at) AS last_arrived_at,
        CASE WHEN count(rule_id) = 0 THEN 'unwatched' WHEN readings = 0 THEN 'never_seen'
             ELSE 'watched' END AS coverage
    FROM mentions GROUP BY series
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each rule would raise at each candidate threshold."""
    results = MonitoredFeed(spark, data_dir).results(tuning.HAS_THRESHOLD)
    return tuning.sweep_thresholds(results, CANDIDATE_THRESHOLDS)


THRESHOLD_SWEEP_SQL = f"""
    WITH {RESULTS_SQL},
    tried AS (
        SELECT rule_id, rule, slot, candidate,
            n > 0 AND if(rule = 'range', max_value::HUGEINT - min_value > candidate,
                         avg_value < candidate) AS fires
        FROM (SELECT *, unnest({CANDIDATE_THRESHOLDS}) AS candidate FROM results)
        WHERE rule IS NOT NULL)
    SELECT rule_id, rule, candidate, count(*) FILTER (fires) AS alert_slots,
        count(*) FILTER (fires AND NOT fired) AS episodes
    FROM (SELECT *,
              lag(fires, 1, false) OVER (PARTITION BY rule_id, candidate ORDER BY slot) AS fired
          FROM tried)
    GROUP BY ALL
"""


def suggest_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's tightest threshold that alerts in at most 5% of windows."""
    return tuning.suggest_thresholds(
        MonitoredFeed(spark, data_dir).results(tuning.HAS_THRESHOLD)
    )


SUGGEST_THRESHOLDS_SQL = f"""
    WITH {RESULTS_SQL}
    SELECT rule_id, rule, count(*) FILTER (n > 0) AS windows,
        count(*) FILTER (status = 'alert') AS alert_slots,
        if(rule = 'range',
           list_reverse_sort(list((max_value::HUGEINT - min_value)::DOUBLE) FILTER (n > 0)),
           list_sort(list(avg_value) FILTER (n > 0)))[windows // 20 + 1] AS suggested
    FROM results WHERE rule IS NOT NULL GROUP BY rule_id, rule
"""


def late_data_status_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that were raised or missed only because of late data or clock skew."""
    feed = read_table(spark, data_dir, "live_readings")
    return tuning.compare_event_and_arrival_time(feed, _rules(spark, data_dir))


LATE_DATA_STATUS_DIFF_SQL = f"""
    WITH {RESULTS_SQL}, by_event AS ({rule_evaluation_sql("dated")})
    SELECT rule_id, a.series, slot, a.status AS arrival_status, e.status AS event_status
    FROM results a JOIN by_event e USING (rule_id, slot) WHERE a.status != e.status
"""


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest rules on the archive in hourly slots, counting how often each would have fired."""
    readings = archived_readings(spark, data_dir)
    return tuning.backtest(readings, _rules(spark, data_dir), *REPORTING_DAYS)


ALERT_BACKTEST_SQL = f"""
    WITH {READINGS_SQL}, {RULES_SQL},
    slots AS (
        SELECT unnest(range(epoch(DATE '{REPORTING_DAYS[0]}')::BIGINT // 3600,
                            epoch(DATE '{REPORTING_DAYS[1]}')::BIGINT // 3600 + 24)) AS slot),
    hourly AS (SELECT *, floor(epoch(ts) / 3600)::BIGINT AS slot FROM readings)
    SELECT rule_id, series, make_timestamp(slot * 3600000000)::DATE AS reading_date,
        count(*) FILTER (status = 'ok') AS ok_slots,
        count(*) FILTER (status = 'alert') AS alert_slots,
        count(*) FILTER (status = 'no_data') AS no_data_slots
    FROM ({rule_evaluation_sql("hourly")}) GROUP BY ALL
"""


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall against inspection labels."""
    rules = _rules(spark, data_dir).where(tuning.HAS_THRESHOLD)
    daily_results = tuning.backtest(
        archived_readings(spark, data_dir), rules, *REPORTING_DAYS
    )
    labels = latest_verdicts(read_table(spark, data_dir, "fault_labels"))
    return tuning.score_backtest(rules, daily_results, labels)


RULE_SCORECARD_SQL = f"""
    WITH {RULES_SQL},
    verdicts AS (
        SELECT series, reading_date, arg_max(faulty, inspection_id) AS faulty
        FROM fault_labels WHERE faulty IS NOT NULL GROUP BY ALL),
    days AS (
        SELECT rule_id, faulty, alert_slots > 0 AS fired
        FROM ({ALERT_BACKTEST_SQL}) JOIN verdicts USING (series, reading_date))
    SELECT rule_id, series, rule,
        count(*) FILTER (faulty AND fired) AS caught,
        count(*) FILTER (faulty AND NOT fired) AS missed,
        count(*) FILTER (NOT faulty AND fired) AS false_alarms,
        count(*) FILTER (NOT faulty AND NOT fired) AS quiet,
        caught / nullif(caught + false_alarms, 0) AS alert_precision,
        caught / nullif(caught + missed, 0) AS alert_recall
    FROM rules LEFT JOIN days USING (rule_id) WHERE rule IS NOT NULL GROUP BY 1, 2, 3
"""
