"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import os
import time
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random
from threading import Thread

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gaugeline.alerting.rules import BUILT_IN_RULES, RISING, validate_rules
from gaugeline.plans import alerts, inputs, messages, monitoring, streams
from gaugeline.schemas import TABLE_SCHEMAS
from gaugeline.session import using_settings
from gaugeline.sources.archive import Archive
from gaugeline.sources.datasets import read_table, stream_table, table_path
from gaugeline.sources.tables import read_stored
from gaugeline.sources.topics import FolderTopic
from gaugeline.streaming import anomalies, consumers, ingest, upserts, windows
from gaugeline.streaming.intake import Intake
from gaugeline.streaming.job import StreamJob, StreamOptions, RunMode
from gaugeline.streaming.monitor import RuleMonitor, SlotStream
from tests.awkward import table_rows
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_df,
    rows_of,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class CrashingJob(StreamJob):
    """Fails after writing its first micro-batch, before Spark commits it to the checkpoint."""

    def each_batch(self, name, stream_df, handler, mode="append"):
        def write_and_crash(batch, number):
            handler(batch, number)
            crash(batch, number)

        super().each_batch(name, stream_df, write_and_crash, mode)


def crash(batch, number):
    raise RuntimeError("crash made up for the test")


class LandingZone:
    """An input directory that receives one table's rows as successive Parquet files."""

    def __init__(self, folder: Path, table: str):
        self.data_dir = str(folder / "input")
        self.table = table
        self.path = Path(table_path(self.data_dir, table))
        self.path.mkdir(parents=True)

    def add(self, rows) -> None:
        file_index = len(list(self.path.iterdir()))
        file_path = self.path / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[self.table]), file_path)
        os.utime(file_path, (time.time() - 100 + file_index,) * 2)


def run_incrementally(spark, folder, table, set_up, rows=None):
    """Ingest the rows as five files over three runs, crashing the second if it uses `each_batch`."""
    rows = table_rows(table) if rows is None else rows
    boundaries = [
        0,
        1,
        len(rows) // 4,
        len(rows) // 4 + 3,
        2 * len(rows) // 3,
        len(rows),
    ]
    chunks = [rows[start:stop] for start, stop in zip(boundaries, boundaries[1:])]
    landing = LandingZone(folder, table)
    runs = [
        (StreamJob, chunks[:2], RunMode.CAUGHT_UP),
        (CrashingJob, chunks[2:4], RunMode.CAUGHT_UP),
        (StreamJob, chunks[4:], RunMode.END),
    ]
    for job_class, new_chunks, run_mode in runs:
        for chunk in new_chunks:
            landing.add(chunk)
        job = job_class(
            spark, str(folder / "home"), StreamOptions(upserts_per_compaction=3)
        )
        read_output = set_up(job, landing)
        try:
            job.run(run_mode)
        except StreamingQueryException as error:
            assert job_class is CrashingJob and "crash made up for the test" in str(
                error
            )
    return read_output


def adapt_feed_setup(set_up):
    def set_up_from_landing(job, landing):
        return set_up(job, stream_table(job.spark, landing.data_dir, landing.table, 1))

    return set_up_from_landing


def make_folder_topic(job, landing):
    return FolderTopic(
        job.spark, str(landing.path), monitoring.TOPIC, files_per_batch=1
    )


@pytest.mark.parametrize(
    ("set_up", "sql"),
    [
        (windows.slot_summaries, streams.STREAM_SLOT_SUMMARY_SQL),
        (windows.activity_sessions, streams.STREAM_ACTIVITY_SESSIONS_SQL),
        (windows.family_sliding_statistics, streams.STREAM_FAMILY_SLIDING_STATS_SQL),
        (windows.peer_deviations, streams.STREAM_PEER_DEVIATION_SQL),
        (ingest.drop_resent, streams.STREAM_DEDUP_READINGS_SQL),
        (upserts.series_tiles, streams.STREAM_SERIES_TILES_SQL),
    ],
    ids=lambda parameter: getattr(parameter, "__name__", ""),
)
def test_feed_views_match_sql(spark, tmp_path, awkward_dir, set_up, sql):
    read_output = run_incrementally(
        spark, tmp_path, "live_readings", adapt_feed_setup(set_up)
    )
    assert not read_output().isEmpty()
    assert_matches_sql(read_output(), sql, awkward_dir)


def test_hourly_rollup_matches_sql(spark, tmp_path, awkward_dir):
    read_output = run_incrementally(
        spark, tmp_path, "archive_readings", adapt_feed_setup(upserts.hourly_rollup)
    )
    assert_matches_sql(
        read_output(), streams.STREAM_HOURLY_ROLLUP_UPSERT_SQL, awkward_dir
    )


def test_baseline_deviations_match_sql(spark, tmp_path, awkward_dir):
    archived_df = read_table(spark, awkward_dir, "archive_readings")
    set_up = adapt_feed_setup(
        partial(anomalies.baseline_deviations, archived=archived_df)
    )
    read_output = run_incrementally(spark, tmp_path, "live_readings", set_up)
    assert not read_output().isEmpty()
    assert_matches_sql(
        read_output(), streams.STREAM_BASELINE_DEVIATION_SQL, awkward_dir
    )


def test_topic_monitor_end_to_end(spark, tmp_path, awkward_dir):
    archive = Archive(spark, str(tmp_path / "archive"))

    def set_up(job, landing):
        rule_lines_df = read_table(spark, awkward_dir, "rule_lines")
        return consumers.monitor_topic(
            job, make_folder_topic(job, landing), archive, rule_lines_df
        )

    tables = run_incrementally(spark, tmp_path, "topic_messages", set_up)
    captured_df = archive.read().withColumnRenamed("seq", "msg_id")
    rejected_df = (
        tables.quarantine().groupBy("msg_id", "topic", "payload", "failed_at").count()
    )
    rejected_sql = (
        f"FROM ({messages.REJECTED_MESSAGES_SQL}) WHERE topic = '{monitoring.TOPIC}'"
    )
    assert_matches_sql(
        tables.results().drop("message"), monitoring.TOPIC_RESULTS_SQL, awkward_dir
    )
    assert_matches_sql(
        tables.progress(), monitoring.STREAM_INGEST_COUNTS_SQL, awkward_dir
    )
    assert_matches_sql(captured_df, monitoring.CAPTURE_TOPIC_SQL, awkward_dir)
    assert_matches_sql(
        rejected_df.withColumnRenamed("count", "deliveries"), rejected_sql, awkward_dir
    )


def test_topic_monitor_in_single_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    results_df = monitoring.monitor_topic(spark, data_dir)
    assert_matches_sql(
        results_df.drop("message"), monitoring.TOPIC_RESULTS_SQL, data_dir
    )
    assert results_df.where("(message IS NULL) != (status = 'ok')").isEmpty()


def test_topic_summaries_include_arbitrarily_late_readings(
    spark, tmp_path, awkward_dir
):
    def set_up(job, landing):
        return consumers.summarize_topic(job, make_folder_topic(job, landing))

    sql = f"""WITH {monitoring.TOPIC_SLOTS}
              SELECT series, epoch_us(ts) // 30000000 AS slot, {inputs.SUMMARY_AGGREGATES_SQL}
              FROM arrived GROUP BY 1, 2"""
    assert_matches_sql(
        run_incrementally(spark, tmp_path, "topic_messages", set_up)(), sql, awkward_dir
    )


def test_status_and_notifications_match_sql(spark, tmp_path, awkward_dir):
    def set_up(job, feed_df):
        rules = validate_rules(read_table(spark, awkward_dir, "window_rules"))
        return RuleMonitor(
            SlotStream.by_arrival(job, feed_df), rules
        ).status_and_notifications()

    read_status, read_notifications = run_incrementally(
        spark, tmp_path, "live_readings", adapt_feed_setup(set_up)
    )
    assert_matches_sql(
        read_status(), monitoring.DASHBOARD_LATEST_STATUS_SQL, awkward_dir
    )
    assert_matches_sql(
        read_notifications(), monitoring.STREAM_STATUS_CHANGES_SQL, awkward_dir
    )


def test_custom_rule_receives_history_when_streaming(spark, tmp_path, awkward_dir):
    def set_up(job, feed_df):
        registry = BUILT_IN_RULES.register(RISING)
        rules = validate_rules(read_table(spark, awkward_dir, "window_rules"), registry)
        return RuleMonitor(
            SlotStream.by_arrival(job, feed_df), rules, registry
        ).results()

    results_df = run_incrementally(
        spark, tmp_path, "live_readings", adapt_feed_setup(set_up)
    )()
    status_df = results_df.select("rule_id", "series", "rule", "slot", "status")
    assert_matches_sql(status_df, alerts.CUSTOM_RULE_DISPATCH_SQL, awkward_dir)


def test_event_time_monitor_evaluates_rules_and_stores_excluded_rows(
    spark, tmp_path, awkward_dir
):
    def set_up(job, feed_df):
        rules = validate_rules(read_table(spark, awkward_dir, "window_rules"))
        return RuleMonitor(SlotStream.by_sensor_time(job, feed_df), rules).results()

    results_df = run_incrementally(
        spark, tmp_path, "live_readings", adapt_feed_setup(set_up)
    )()
    status_df = results_df.drop("window_size", "rule", "avg_value", "message")
    excluded_df = read_stored(spark, str(tmp_path / "home" / "set_aside")).select("seq")
    excluded_sql = (
        f"WITH {inputs.SLOTS_SQL} SELECT seq FROM feed EXCEPT SELECT seq FROM timely"
    )
    assert_matches_sql(status_df, monitoring.STREAM_WINDOW_ALERTS_SQL, awkward_dir)
    assert_matches_sql(excluded_df, excluded_sql, awkward_dir)


def test_adaptive_models_flag_spikes_and_adapt_to_level_shift(spark, tmp_path):
    rng = Random(6)
    spikes = {
        ("known", 0): 900,
        ("known", 500): -9999,
        ("new", 10): 900,
        ("new", 700): 400,
    }
    rows = [
        (
            series,
            timestamp_at(second),
            spikes.get((series, second), level + rng.randrange(5)),
            timestamp_at(second),
        )
        for second in range(0, 2400, 10)
        for series, level in [
            ("known", 50),
            ("new", 50),
            ("moved", 50 if second < 900 else 150),
        ]
    ]
    rows = [
        (seq, *row)
        for seq, row in enumerate([*rows, (None, None, 1, timestamp_at(2400))])
    ]
    history = [
        (hour, "known", timestamp_at(hours=-hour), 50 + hour % 5)
        for hour in range(1, 50)
    ]
    archived_df = make_df(spark, history, TABLE_SCHEMAS["archive_readings"])
    set_up = adapt_feed_setup(
        partial(anomalies.adaptive_anomalies, archived=archived_df)
    )
    anomalies_df = run_incrementally(
        spark, tmp_path / "pieces", "live_readings", set_up, rows
    )()

    detected = {
        (name, (ts - timestamp_at()).seconds)
        for name, ts in rows_of(anomalies_df.select("series", "ts"))
    }
    shift_seconds = {second for series, second in detected if series == "moved"}
    assert detected - {("moved", second) for second in shift_seconds} == set(spikes) - {
        ("new", 10)
    }
    assert min(shift_seconds) == 900 and max(shift_seconds) < 1200

    landing = LandingZone(tmp_path, "live_readings")
    landing.add(rows)
    job = StreamJob(spark, str(tmp_path / "home"))
    read_single_batch_output = set_up(job, landing)
    job.run(RunMode.END)
    assert_same_rows(anomalies_df, read_single_batch_output())


def test_int64_sum_overflow_does_not_stop_monitor(spark, tmp_path):
    landing = LandingZone(tmp_path, "live_readings")
    landing.add(
        [
            (seq, "a", timestamp_at(), -(2**63), timestamp_at(20 * seq))
            for seq in range(3)
        ]
    )
    job = StreamJob(spark, str(tmp_path / "home"))
    slots = SlotStream.by_arrival(
        job, stream_table(spark, landing.data_dir, landing.table)
    )
    rules_df = make_df(
        spark, [(1, "a", 2, "low_avg", None)], TABLE_SCHEMAS["window_rules"]
    )
    read_results = RuleMonitor(slots, validate_rules(rules_df)).results()
    job.run(RunMode.END)
    assert_same_rows(
        read_results().select("sum_value", "n", "avg_value", "status"),
        [(None, n, -(2.0**63), "alert") for n in (2, 3)],
    )


def test_cluster_state_store_uses_changelog_checkpointing(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr("gaugeline.streaming.job.runs_locally", lambda _: False)
    read_output = run_incrementally(
        spark, tmp_path, "live_readings", adapt_feed_setup(windows.activity_sessions)
    )
    assert any(tmp_path.rglob("*.changelog"))
    assert_matches_sql(read_output(), streams.STREAM_ACTIVITY_SESSIONS_SQL, awkward_dir)


def make_message(msg_id, offset_seconds):
    payload = f'{{"series": "a", "timestamp": {msg_id}, "value": 1}}'
    return (msg_id, monitoring.TOPIC, timestamp_at(offset_seconds), None, payload)


def test_latest_starting_offset_persists_across_restarts(spark, tmp_path):
    landing = LandingZone(tmp_path, "topic_messages")
    archive = Archive(spark, str(tmp_path / "archive"))
    for msg_id in range(3):
        landing.add([make_message(msg_id, msg_id)])
        job = StreamJob(spark, str(tmp_path / "home"))
        consumers.capture_topic(
            job, make_folder_topic(job, landing), archive, earliest=False
        )
        job.run(RunMode.CAUGHT_UP)
    assert rows_of(archive.read().select("seq")) == [(1,), (2,)]


def test_out_of_order_rows_are_aggregated_or_stored_as_late(spark, tmp_path):
    landing = LandingZone(tmp_path, "live_readings")
    for minute in (0, 9, 3, 10, 1):
        seconds = range(60 * minute, 60 * minute + 60)
        landing.add(
            [
                (second, "a", timestamp_at(second), 1, timestamp_at(second))
                for second in seconds
            ]
        )
    job = StreamJob(spark, str(tmp_path / "home"))
    read_summaries = adapt_feed_setup(windows.slot_summaries)(job, landing)
    job.run(RunMode.END)
    landing.add([(9999, "a", timestamp_at(9999), 1, timestamp_at(9999))])
    job.run(RunMode.END)
    late_df = read_stored(spark, job.path("too_late")).select("seq")
    assert_same_rows(late_df, zip([*range(60, 120), *range(180, 240), 9999]))
    assert_same_rows(read_summaries().select("n"), [(30,)] * 6)


def test_unordered_table_is_processed_in_bounded_slices(spark, tmp_path, awkward_dir):
    options = StreamOptions(slice_rows=len(table_rows("live_readings")) // 7)
    job = StreamJob(spark, str(tmp_path), options)
    read_summaries = windows.slot_summaries(
        job, stream_table(spark, awkward_dir, "live_readings")
    )
    job.run(RunMode.END)
    assert_matches_sql(read_summaries(), streams.STREAM_SLOT_SUMMARY_SQL, awkward_dir)
    assert len(list(tmp_path.glob("checkpoints/set_aside/commits/[0-9]*"))) == 4
    assert (
        not any(tmp_path.glob("intake/**/*.parquet"))
        and not (tmp_path / "too_late").exists()
    )


def test_batch_staging_is_idempotent(spark, tmp_path):
    landing = LandingZone(tmp_path, "live_readings")
    landing.add([(1, "a", timestamp_at(), 1, timestamp_at())])

    def run_job(batch_callback):
        job = StreamJob(spark, str(tmp_path / "home"))
        feed_df = stream_table(spark, landing.data_dir, landing.table)
        read_output = job.append("rows", job.admit(feed_df, batch_callback))
        job.run(RunMode.CAUGHT_UP)
        return read_output()

    with pytest.raises(StreamingQueryException):
        run_job(crash)
    assert run_job(None).count() == 1


def test_capture_compacts_archive_automatically(spark, tmp_path):
    landing = LandingZone(tmp_path, "topic_messages")
    archive = Archive(spark, str(tmp_path / "archive"))
    for msg_id in range(6):
        landing.add([make_message(msg_id, msg_id)])
    job = StreamJob(
        spark, str(tmp_path / "home"), StreamOptions(upserts_per_compaction=2)
    )
    consumers.capture_topic(job, make_folder_topic(job, landing), archive)
    job.run(RunMode.CAUGHT_UP)
    assert archive.read().count() == 6
    assert (
        len({Path(file_path).parent for file_path in archive.read().inputFiles()}) == 1
    )


def test_replay_clock_advances_after_idle_timeout_without_dropping_rows(
    spark, tmp_path
):
    intake = Intake(
        spark, str(tmp_path), disorder_seconds=10, slice_rows=100, patience_seconds=600
    )

    def ingest_reading(batch_id, offset_seconds):
        df = make_df(
            spark,
            [(batch_id, "a", timestamp_at(), 1, timestamp_at(offset_seconds))],
            TABLE_SCHEMAS["live_readings"],
        )
        intake.stage(df, batch_id, refuse=pytest.fail)
        intake.release(*intake.pending())

    for batch_id, idle_seconds in enumerate([590, 900]):
        ingest_reading(batch_id, 5 * batch_id)
        intake.beat(datetime.now(UTC) + timedelta(seconds=idle_seconds))
    ingest_reading(2, 10)
    arrivals_df = spark.read.parquet(f"{tmp_path}/released/*").select(
        "seq", "arrived_at"
    )
    first, second, third = (arrived_at for _, arrived_at in rows_of(arrivals_df))
    assert (first, second) == (timestamp_at(), timestamp_at(5)) and timestamp_at(
        300
    ) <= third <= timestamp_at(330)


def test_restart_rejects_changed_slot_length(spark, tmp_path):
    StreamJob(spark, str(tmp_path)).run(RunMode.CAUGHT_UP)
    with pytest.raises(ValueError, match="slot_seconds=30"):
        StreamJob(spark, str(tmp_path), StreamOptions(slot_seconds=60)).run(
            RunMode.CAUGHT_UP
        )


def test_tick_closes_empty_slots(spark, tmp_path):
    landing = LandingZone(tmp_path, "topic_messages")
    landing.add([make_message(1, 5)])
    job = StreamJob(spark, str(tmp_path / "home"))
    read_progress = consumers.count_topic(job, make_folder_topic(job, landing))
    job.run(RunMode.CAUGHT_UP)
    assert read_progress().isEmpty()
    for second in (70, 105):
        job.tick(timestamp_at(second))
    job.run(RunMode.CAUGHT_UP)
    counts = [tuple(row[1:]) for row in read_progress().orderBy("slot").collect()]
    assert counts == [(1, 0, 1), (0, 0, 1), (0, 0, 1)]


def run_job_until(job, is_done) -> None:
    job_thread = Thread(target=job.run)
    job_thread.start()
    try:
        deadline = time.monotonic() + 90
        while job_thread.is_alive() and not is_done() and time.monotonic() < deadline:
            time.sleep(0.5)
    finally:
        job.stop()
        job_thread.join()


def test_idle_job_reports_no_data_using_wall_clock(spark, tmp_path):
    landing = LandingZone(tmp_path, "live_readings")
    options = StreamOptions(slot_seconds=1, disorder_seconds=1)
    job = StreamJob(spark, str(tmp_path / "home"), options)
    slots = SlotStream.by_arrival(
        job, stream_table(spark, landing.data_dir, landing.table)
    )
    rules_df = make_df(
        spark, [(1, "a", 2, "range", None)], TABLE_SCHEMAS["window_rules"]
    )
    read_results = RuleMonitor(slots, validate_rules(rules_df)).results()
    run_job_until(job, lambda: not read_results().isEmpty())
    assert {row.status for row in read_results().collect()} == {"no_data"}


def test_status_becomes_no_data_after_live_feed_stops(spark, tmp_path):
    landing = LandingZone(tmp_path, "live_readings")
    options = StreamOptions(slot_seconds=3, disorder_seconds=1)
    job = StreamJob(spark, str(tmp_path / "home"), options)
    slots = SlotStream.by_arrival(
        job, stream_table(spark, landing.data_dir, landing.table)
    )
    rules_df = make_df(
        spark, [(1, "a", 2, "range", None)], TABLE_SCHEMAS["window_rules"]
    )
    read_results = RuleMonitor(slots, validate_rules(rules_df)).results()
    landing.add([(1, "a", timestamp_at(), 1, datetime.now(UTC))])
    run_job_until(job, lambda: read_results().count() >= 3)
    statuses = [row.status for row in read_results().orderBy("slot").take(3)]
    assert statuses == ["ok", "ok", "no_data"]
