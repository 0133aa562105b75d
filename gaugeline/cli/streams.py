"""Subcommands that run streaming jobs."""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.alerting.rules import BUILT_IN_RULES, RuleBook, validate_rules
from gaugeline.cli.options import add_archive, add_command, add_topic, open_topic
from gaugeline.sources import files
from gaugeline.sources.archive import Archive
from gaugeline.sources.datasets import stream_parquet
from gaugeline.sources.text_files import read_rule_file
from gaugeline.streaming import anomalies, consumers, ingest, upserts, windows
from gaugeline.streaming.job import StreamJob, StreamOptions, RunMode
from gaugeline.streaming.monitor import RuleMonitor, SlotStream

_VIEWS = {
    "slot-summaries": windows.slot_summaries,
    "sessions": windows.activity_sessions,
    "family-statistics": windows.family_sliding_statistics,
    "peer-deviations": windows.peer_deviations,
    "fleet-overview": windows.fleet_overview,
    "distinct-readings": ingest.drop_resent,
    "tiles": upserts.series_tiles,
    "hourly-rollup": upserts.hourly_rollup,
}
_DETECTORS = {
    "baseline": anomalies.baseline_deviations,
    "adaptive": anomalies.adaptive_anomalies,
}
_CLOCKS = {"arrival": SlotStream.by_arrival, "sensor": SlotStream.by_sensor_time}


def monitor(spark: SparkSession, options: Namespace) -> None:
    """Archive and count a topic's readings, and evaluate the rules in a rule file."""
    job = _job(spark, options)
    topic = open_topic(spark, options, options.max_per_batch)
    rule_lines = read_rule_file(spark, options.rules) if options.rules else None
    archive = Archive(spark, options.archive)
    from_earliest = options.start == "earliest"
    consumers.monitor_topic(
        job, topic, archive, rule_lines, _build_rule_registry(options), from_earliest
    )
    job.run(RunMode(options.until))


def silence(spark: SparkSession, options: Namespace) -> None:
    """Evaluate the rules in a rule file whenever the entire topic is idle."""
    job = _job(spark, options)
    topic = open_topic(spark, options, options.max_per_batch)
    rule_lines = read_rule_file(spark, options.rules)
    from_earliest = options.start == "earliest"
    consumers.watch_silence(
        job, topic, rule_lines, _build_rule_registry(options), from_earliest
    )
    job.run(RunMode(options.until))


def capture(spark: SparkSession, options: Namespace) -> None:
    """Archive a topic's readings."""
    job = _job(spark, options)
    topic = open_topic(spark, options, options.max_per_batch)
    archive = Archive(spark, options.archive)
    consumers.capture_topic(job, topic, archive, options.start == "earliest")
    job.run(RunMode(options.until))


def count(spark: SparkSession, options: Namespace) -> None:
    """Count a topic's readings and rejected messages per arrival-time slot."""
    job = _job(spark, options)
    topic = open_topic(spark, options, options.max_per_batch)
    consumers.count_topic(job, topic, options.start == "earliest")
    job.run(RunMode(options.until))


def summarize(spark: SparkSession, options: Namespace) -> None:
    """Aggregate a topic's readings per series and event-time slot, however late they arrive."""
    job = _job(spark, options)
    topic = open_topic(spark, options, options.max_per_batch)
    consumers.summarize_topic(job, topic, options.start == "earliest")
    job.run(RunMode(options.until))


def judge(spark: SparkSession, options: Namespace) -> None:
    """Evaluate typed rules on a feed and write results, current status and notifications."""
    job = _job(spark, options)
    files.require_exists(spark, options.rules, "rule table")
    registry = _build_rule_registry(options)
    rules = spark.read.schema(schemas.TABLE_SCHEMAS["window_rules"]).parquet(
        options.rules
    )
    slots = _CLOCKS[options.clock](job, _read_feed_stream(spark, options))
    rule_monitor = RuleMonitor(slots, validate_rules(rules, registry), registry)
    rule_monitor.results()
    rule_monitor.status_and_notifications()
    job.run(RunMode(options.until))


def maintain(spark: SparkSession, options: Namespace) -> None:
    """Maintain a materialized view of a feed."""
    job = _job(spark, options)
    _VIEWS[options.view](job, _read_feed_stream(spark, options))
    job.run(RunMode(options.until))


def detect(spark: SparkSession, options: Namespace) -> None:
    """Detect anomalies in a feed, initializing the detector from the archive."""
    job = _job(spark, options)
    archived = Archive.existing(spark, options.archive).read()
    _DETECTORS[options.detector](job, _read_feed_stream(spark, options), archived)
    job.run(RunMode(options.until))


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""
    parsers = {
        handler: _add_job(subparsers, handler)
        for handler in (
            monitor,
            silence,
            capture,
            count,
            summarize,
            judge,
            maintain,
            detect,
        )
    }
    for handler in (monitor, silence, capture, count, summarize):
        add_topic(parsers[handler])
        parsers[handler].add_argument(
            "--start",
            choices=("earliest", "latest"),
            default="earliest",
            help="where the job's first run begins",
        )
    for handler in (judge, maintain, detect):
        parsers[handler].add_argument(
            "--feed", required=True, help="folder in which readings land"
        )
    for handler in (monitor, capture, detect):
        add_archive(parsers[handler])
    for handler in (monitor, silence, judge):
        parsers[handler].add_argument(
            "--register",
            action="append",
            default=[],
            type=resolve_name,
            metavar="MODULE:RULE",
            help="a rule of your own; may be repeated",
        )
    for handler in (monitor, silence):
        parsers[handler].add_argument(
            "--rules",
            required=handler is silence,
            help="file of series,window_size[,rule[,threshold]]",
        )
    parsers[judge].add_argument("--rules", required=True, help="Parquet table of rules")
    parsers[judge].add_argument("--clock", choices=_CLOCKS, default="arrival")
    parsers[maintain].add_argument("view", choices=_VIEWS)
    parsers[detect].add_argument("detector", choices=_DETECTORS)


def _add_job(subparsers, handler) -> ArgumentParser:
    parser = add_command(subparsers, handler)
    parser.add_argument(
        "--home", required=True, help="folder of the job's tables and checkpoints"
    )
    parser.add_argument(
        "--until", choices=[mode.value for mode in RunMode], default="stopped"
    )
    parser.add_argument("--batch-seconds", type=int, default=StreamOptions.slot_seconds)
    parser.add_argument(
        "--disorder-seconds",
        type=int,
        default=StreamOptions.disorder_seconds,
        help="how far the source may stray from arrival order",
    )
    parser.add_argument(
        "--max-per-batch", type=int, help="most files, or Kafka messages, at once"
    )
    parser.add_argument(
        "--heartbeat",
        action=BooleanOptionalAction,
        default=StreamOptions.heartbeat,
        help="close silent slots by the clock while following",
    )
    return parser


def _job(spark: SparkSession, options: Namespace) -> StreamJob:
    stream_options = StreamOptions(
        slot_seconds=options.batch_seconds,
        disorder_seconds=options.disorder_seconds,
        heartbeat=options.heartbeat,
    )
    return StreamJob(spark, options.home, stream_options)


def _read_feed_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    schema = schemas.TABLE_SCHEMAS["live_readings"]
    return stream_parquet(spark, options.feed, schema, options.max_per_batch)


def _build_rule_registry(options: Namespace) -> RuleBook:
    registry = BUILT_IN_RULES
    for rule in options.register:
        registry = registry.register(rule)
    return registry
