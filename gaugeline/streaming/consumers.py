"""Topic consumers. Each registers its streaming queries on a job, ready for ``job.run``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeline.alerting.rules import BUILT_IN_RULES, RuleBook, parse_rule_lines
from gaugeline.operators.messages import accepted, decode, drop_valid_payloads
from gaugeline.sources.archive import Archive
from gaugeline.sources.topics import Topic
from gaugeline.streaming.ingest import capture
from gaugeline.streaming.job import Reader, StreamJob
from gaugeline.streaming.monitor import RuleMonitor, SlotStream, report_progress
from gaugeline.streaming.upserts import upsert_slot_summaries


@dataclass(frozen=True)
class MonitorTables:
    """Readers for the outputs of :func:`monitor_topic`; ``results`` is ``None`` without rules."""

    quarantine: Reader
    progress: Reader
    results: Reader | None


def monitor_topic(
    job: StreamJob,
    topic: Topic,
    archive: Archive,
    rule_lines: DataFrame | None = None,
    rule_book: RuleBook = BUILT_IN_RULES,
    earliest: bool = True,
) -> MonitorTables:
    """Archive a topic's readings, count them per slot, and evaluate the rules in a rule file.

    Each message is read and decoded once.
    """
    decoded = _read_decoded_stream(job, topic, earliest)
    archive_batch, quarantine = capture(job, decoded, archive)
    slots = SlotStream.of_messages(job, decoded, also=archive_batch)
    results = None
    if rule_lines is not None:
        results = RuleMonitor(
            slots, parse_rule_lines(rule_lines, rule_book), rule_book
        ).results()
    return MonitorTables(quarantine, report_progress(slots), results)


def watch_silence(
    job: StreamJob,
    topic: Topic,
    rule_lines: DataFrame,
    rule_book: RuleBook = BUILT_IN_RULES,
    earliest: bool = True,
) -> Reader:
    """Evaluate the rules in a rule file for each slot in which the whole topic is idle."""
    slots = SlotStream.of_messages(job, _read_decoded_stream(job, topic, earliest))
    return RuleMonitor(
        slots, parse_rule_lines(rule_lines, rule_book), rule_book
    ).dead_slot_results()


def capture_topic(
    job: StreamJob, topic: Topic, archive: Archive, earliest: bool = True
) -> Reader:
    """Archive a topic's readings and return a reader for the quarantined messages."""
    decoded = _read_decoded_stream(job, topic, earliest)
    archive_batch, quarantine = capture(job, decoded, archive)
    job.each_batch("archive", decoded, archive_batch)
    return quarantine


def count_topic(job: StreamJob, topic: Topic, earliest: bool = True) -> Reader:
    """Count a topic's readings and rejected messages per arrival-time slot."""
    return report_progress(
        SlotStream.of_messages(job, _read_decoded_stream(job, topic, earliest))
    )


def summarize_topic(job: StreamJob, topic: Topic, earliest: bool = True) -> Reader:
    """Summarize a topic's readings per series and event-time slot, however late they arrive."""
    return upsert_slot_summaries(
        job, accepted(_read_decoded_stream(job, topic, earliest))
    )


def _read_decoded_stream(job: StreamJob, topic: Topic, earliest: bool) -> DataFrame:
    return drop_valid_payloads(decode(topic.subscribe(job.home, earliest)))
