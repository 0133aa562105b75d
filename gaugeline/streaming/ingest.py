"""Streaming ingestion: archive a topic's readings and filter out those that can't be used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from gaugeline.operators.messages import accepted
from gaugeline.operators.readings import COMPLETE
from gaugeline.sources.archive import Archive
from gaugeline.sources.topics import with_write_seq
from gaugeline.streaming.job import BatchHandler, Reader, StreamJob

# How far a reading's event time may be before or after its arrival time and still be accepted.
LATE_SECONDS = 120
AHEAD_SECONDS = 60

_QUARANTINE_COLUMNS = ("msg_id", "topic", "arrived_at", "payload", "failed_at")


def capture(
    job: StreamJob, decoded: DataFrame, archive: Archive
) -> tuple[BatchHandler, Reader]:
    """Upsert every reading into the archive, however late, and quarantine invalid messages.

    Returns a handler for the micro-batches of ``decoded`` and a reader for the job's
    ``quarantine`` table. The handler also compacts the date partitions it writes to most often.
    """
    quarantine = job.table("quarantine", decoded.select(*_QUARANTINE_COLUMNS).schema)

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.store(quarantine, batch_df.where("failed_at IS NOT NULL"), batch_id)
        archive.upsert(with_write_seq(accepted(batch_df), batch_id))
        archive.table.tidy(job.options.upserts_per_compaction)

    return archive_batch, quarantine.read


def flag_late_and_early(
    job: StreamJob,
    feed: DataFrame,
    late_seconds: int = LATE_SECONDS,
    ahead_seconds: int = AHEAD_SECONDS,
) -> DataFrame:
    """Admit the feed, add any rejection reason as ``set_aside``, and write rejects to a table.

    Lateness depends only on a row's event time and arrival time, never on the watermark, so the
    result is independent of micro-batch boundaries.
    """
    flagged = job.admit(feed).selectExpr(
        "*",
        f"""CASE WHEN NOT ({COMPLETE}) THEN 'incomplete'
                 WHEN ts < arrived_at - INTERVAL {late_seconds} SECONDS THEN 'late'
                 WHEN ts > arrived_at + INTERVAL {ahead_seconds} SECONDS THEN 'ahead' END AS set_aside""",
    )
    job.append("set_aside", flagged.where("set_aside IS NOT NULL"))
    return flagged


def with_event_time_watermark(
    job: StreamJob,
    feed: DataFrame,
    late_seconds: int = LATE_SECONDS,
    ahead_seconds: int = AHEAD_SECONDS,
) -> DataFrame:
    """Return the readings that pass :func:`flag_late_and_early`, with a watermark on ``ts``.

    The delay is long enough that none of them can fall behind the watermark.
    """
    readings = (
        flag_late_and_early(job, feed, late_seconds, ahead_seconds)
        .where("set_aside IS NULL")
        .drop("set_aside")
    )
    return job.with_clock(readings, "ts", late_seconds + ahead_seconds)


def drop_resent(
    job: StreamJob, feed: DataFrame, tolerance_seconds: int = 600
) -> Reader:
    """Deduplicate readings on ``series, ts, value`` and append the first arrival of each.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch. An aggregation finds
    the earliest, at the cost of writing a reading only once no more duplicates can arrive.
    """
    readings = with_event_time_watermark(
        job, feed, tolerance_seconds, tolerance_seconds
    )
    first_arrival = F.min(struct("arrived_at", "seq")).alias("first")
    deduplicated = readings.groupBy("series", "ts", "value").agg(first_arrival)
    return job.append(
        "readings",
        deduplicated.select("series", "ts", "value", "first.seq", "first.arrived_at"),
    )
