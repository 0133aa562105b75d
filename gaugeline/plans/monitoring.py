"""Streaming queries for topic ingestion and rule evaluation, each run to the end of its input."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.alerting.rules import validate_rules
from gaugeline.functions.summaries import SUMMARY_COLUMNS
from gaugeline.plans.files import LOAD_RULES_SQL
from gaugeline.plans.incidents import LATEST_STATUS_SQL
from gaugeline.plans.inputs import (
    DECODED_SQL,
    RESULTS_SQL,
    RULES_SQL,
    SLOTS_SQL,
    files_per_batch,
    create_bounded_job,
    rule_evaluation_sql,
)
from gaugeline.sources.archive import Archive
from gaugeline.sources.datasets import read_table, stream_table, table_path
from gaugeline.sources.topics import FolderTopic
from gaugeline.streaming import consumers
from gaugeline.streaming.job import RunMode
from gaugeline.streaming.monitor import RuleMonitor, SlotStream

TOPIC = "telemetry"
SLOTS_AFTER_THE_LAST = 20

TOPIC_SLOTS = f"""
    {DECODED_SQL},
    log AS (
        SELECT *, epoch_us(arrived_at) // 30000000 AS slot FROM decoded WHERE topic = '{TOPIC}'),
    slots AS (SELECT unnest(generate_series(min(slot), max(slot))) AS slot FROM log),
    arrived AS (SELECT * FROM log WHERE failed_at IS NULL)
"""


def _topic(
    spark: SparkSession, data_dir: str, in_any_order: bool = False
) -> FolderTopic:
    max_files = files_per_batch(spark) if in_any_order else None
    return FolderTopic(spark, table_path(data_dir, "topic_messages"), TOPIC, max_files)


def _build_rule_monitor(slot_stream: SlotStream, data_dir: str) -> RuleMonitor:
    return RuleMonitor(
        slot_stream,
        validate_rules(read_table(slot_stream.job.spark, data_dir, "window_rules")),
    )


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the beginning and store its raw messages for inspection."""
    job = create_bounded_job(spark, "subscribe")
    topic = _topic(spark, data_dir, in_any_order=True)
    read_messages = job.append("messages", topic.subscribe(job.home))
    job.run(RunMode.END)
    return read_messages()


STREAM_SOURCE_SQL = f"""
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at)
    FROM topic_messages WHERE topic = '{TOPIC}'
"""


def monitor_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: decode messages, archive and count readings, and evaluate rules."""
    job = create_bounded_job(spark, "monitor")
    archive = Archive(spark, job.path("archive"))
    rule_lines = read_table(spark, data_dir, "rule_lines")
    tables = consumers.monitor_topic(job, _topic(spark, data_dir), archive, rule_lines)
    job.run(RunMode.END)
    return tables.results()


# The results of monitor_topic, excluding the human-readable message column.
TOPIC_RESULTS_SQL = f"""
    WITH {TOPIC_SLOTS}, rules AS (FROM ({LOAD_RULES_SQL}) WHERE accepted)
    SELECT * EXCLUDE (threshold) FROM ({rule_evaluation_sql("arrived")})
"""


def monitor_silent_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rules while the topic is idle, including a fixed period after its last message."""
    job = create_bounded_job(spark, "silence")
    topic = _topic(spark, data_dir)
    read_results = consumers.watch_silence(
        job, topic, read_table(spark, data_dir, "rule_lines")
    )
    job.run(RunMode.CAUGHT_UP)
    [last_arrival_seconds] = (
        topic.read().selectExpr("unix_seconds(max(arrived_at))").first()
    )
    if last_arrival_seconds is not None:
        end_seconds = (
            last_arrival_seconds + SLOTS_AFTER_THE_LAST * job.options.slot_seconds
        )
        job.tick(datetime.fromtimestamp(end_seconds, UTC))
        job.run(RunMode.END)
    return read_results()


MONITOR_SILENT_FEED_SQL = f"""
    WITH {TOPIC_SLOTS.replace("max(slot)", f"max(slot) + {SLOTS_AFTER_THE_LAST}")},
    rules AS (FROM ({LOAD_RULES_SQL}) WHERE accepted),
    silences AS (
        SELECT s.slot, s.slot - heard.slot AS dead_slots
        FROM slots s ASOF JOIN (SELECT DISTINCT slot FROM log) heard ON s.slot >= heard.slot)
    SELECT rule_id, series, slot, dead_slots, n, status
    FROM ({rule_evaluation_sql("arrived")}) JOIN silences USING (slot) WHERE dead_slots > 0
"""


def capture_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's readings into an archive, keeping the latest record per key."""
    job = create_bounded_job(spark, "capture")
    archive = Archive(spark, job.path("archive"))
    consumers.capture_topic(job, _topic(spark, data_dir, in_any_order=True), archive)
    job.run(RunMode.END)
    return archive.read().withColumnRenamed("seq", "msg_id")


CAPTURE_TOPIC_SQL = f"""
    WITH {TOPIC_SLOTS}
    SELECT series, year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day,
        hour(ts)::INT AS hour, minute(ts)::INT AS minute, ts, arg_max(value, msg_id) AS value,
        max(msg_id) AS msg_id
    FROM arrived GROUP BY series, ts
"""


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings ingested from the topic per slot, with a running total."""
    job = create_bounded_job(spark, "counts")
    read_counts = consumers.count_topic(job, _topic(spark, data_dir))
    job.run(RunMode.END)
    return read_counts()


STREAM_INGEST_COUNTS_SQL = f"""
    WITH {TOPIC_SLOTS},
    counts AS (
        SELECT slot, count(msg_id) - count(failed_at) AS n, count(failed_at) AS rejected
        FROM slots LEFT JOIN log USING (slot) GROUP BY ALL)
    SELECT *, (sum(n) OVER (ORDER BY slot))::BIGINT AS running_total FROM counts
"""


def alerts_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rules on the live feed by arrival time, appending every result to a table."""
    job = create_bounded_job(spark, "results")
    slot_stream = SlotStream.by_arrival(
        job, stream_table(spark, data_dir, "live_readings")
    )
    read_results = _build_rule_monitor(slot_stream, data_dir).results()
    job.run(RunMode.END)
    return read_results().drop("message")


ALERTS_SINK_SQL = f"WITH {RESULTS_SQL} SELECT * EXCLUDE (threshold) FROM results"


def stream_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rules on the live feed by event time, so arrival delays don't shift windows."""
    job = create_bounded_job(spark, "window-alerts")
    slot_stream = SlotStream.by_sensor_time(
        job, stream_table(spark, data_dir, "live_readings")
    )
    read_results = _build_rule_monitor(slot_stream, data_dir).results()
    job.run(RunMode.END)
    return read_results().select(
        "rule_id", "series", "slot", *SUMMARY_COLUMNS, "status"
    )


STREAM_WINDOW_ALERTS_SQL = f"""
    WITH {SLOTS_SQL}, {RULES_SQL}
    SELECT rule_id, series, slot, max_value, min_value, sum_value, n, status
    FROM ({rule_evaluation_sql("timely")})
"""


def dashboard_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a dashboard table of each rule's latest result and when its status began."""
    job = create_bounded_job(spark, "status")
    slot_stream = SlotStream.by_arrival(
        job, stream_table(spark, data_dir, "live_readings")
    )
    read_status, _ = _build_rule_monitor(
        slot_stream, data_dir
    ).status_and_notifications()
    job.run(RunMode.END)
    return read_status()


DASHBOARD_LATEST_STATUS_SQL = LATEST_STATUS_SQL


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one notification each time a rule transitions to ``alert``, ``no_data`` or ``ok``."""
    job = create_bounded_job(spark, "notifications")
    slot_stream = SlotStream.by_arrival(
        job, stream_table(spark, data_dir, "live_readings")
    )
    _, read_notifications = _build_rule_monitor(
        slot_stream, data_dir
    ).status_and_notifications()
    job.run(RunMode.END)
    return read_notifications()


STREAM_STATUS_CHANGES_SQL = f"""
    WITH {RESULTS_SQL}
    SELECT rule_id, series, slot,
        lag(status, 1, 'ok') OVER (PARTITION BY rule_id ORDER BY slot) AS previous_status, status
    FROM results QUALIFY status != previous_status
"""
