"""Archive maintenance jobs: compaction, backfill, statistics and retention."""

from collections.abc import Sequence
from datetime import UTC, datetime
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from gaugeline.analytics.rollups import calendar_statistics, explode_periods
from gaugeline.functions.summaries import SUMMARY_COLUMNS, merge_summaries, summarize
from gaugeline.functions.time import GRAINS, HOUR, as_utc, instant, period_start
from gaugeline.jobs.publishing import parse_and_quarantine
from gaugeline.operators.readings import latest_writes
from gaugeline.operators.series_files import latest_uploaded_readings
from gaugeline.operators.sieve import prefilter_by_bitmap, anti_join_readings
from gaugeline.operators.spread import enough_tasks
from gaugeline.schemas import SUMMARY_SCHEMA
from gaugeline.sources import files
from gaugeline.sources.archive import (
    DATE_KEYS,
    Archive,
    with_calendar_columns,
    sort_for_write,
    lay_out,
)
from gaugeline.sources.scratch import materialize
from gaugeline.sources.tables import Table, store

_KEY = ["series", "ts"]


def compact_write_log(writes: DataFrame, path: str) -> DataFrame:
    """Overwrite the archive at ``path`` with the latest write for each series and timestamp.

    Adds two audit columns: the number of ``writes``, and whether any write ``corrected`` the value.
    """
    audit_aggs = [
        count("*").alias("writes"),
        expr("min(value) != max(value) AS corrected"),
    ]
    return store(lay_out(latest_writes(writes, *audit_aggs)), path, DATE_KEYS)


def backfill(archive: Archive, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse lines from series files and upsert the readings into the archive.

    Returns the ``outcome`` of each uploaded reading: 'inserted', 'updated' or 'confirmed', or
    'set_aside' if retention has already summarized its key. Only the uploaded dates are read and
    only changed rows are written. An update increments the stored ``seq``, so a redelivery of the
    old message can't revert it.
    """
    uploaded = materialize(
        latest_uploaded_readings(parse_and_quarantine(lines, quarantine_path))
    )
    existing = prefilter_by_bitmap(archive.read_dates_of(uploaded), uploaded)
    existing = existing.selectExpr(*_KEY, "value AS stored", "seq + 1 AS seq")
    summarized_keys = prefilter_by_bitmap(
        archive.summarized.read_matching(with_calendar_columns(uploaded)), uploaded
    )
    summarized_keys = summarized_keys.selectExpr(*_KEY, "true AS closed")
    outcome_sql = """CASE WHEN closed THEN 'set_aside' WHEN stored IS NULL THEN 'inserted'
                      WHEN stored = value THEN 'confirmed' ELSE 'updated' END AS outcome"""
    joined = (
        uploaded.join(existing, _KEY, "left")
        .join(summarized_keys, _KEY, "left")
        .fillna({"seq": 0})
    )
    outcomes = materialize(joined.selectExpr(*_KEY, "value", "seq", outcome_sql))
    _append_set_aside_readings(archive, outcomes.where("outcome = 'set_aside'"))
    archive.upsert(outcomes.where("outcome IN ('inserted', 'updated')"))
    return outcomes.drop("seq")


def _append_set_aside_readings(archive: Archive, readings: DataFrame) -> None:
    if not readings.isEmpty():
        archive.set_aside.append(readings)


def write_statistics(
    readings: DataFrame,
    path: str,
    grains: Sequence[str] = GRAINS,
    hourly: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` with statistics of the readings and ``hourly`` summaries."""
    return _store_by_grain(calendar_statistics(readings, grains, hourly), path)


def _store_by_grain(stats: DataFrame, path: str) -> DataFrame:
    return store(
        stats.sortWithinPartitions("grain", "series", "period_start"), path, ["grain"]
    )


class RetentionManager:
    """Downsamples an archive's expired readings into hourly summaries.

    A run has three steps, each a single write: record the expired keys in the archive's ledger,
    summarize that entry's readings under the same write number, and only then delete the readings.
    If a run is interrupted at any point, the ledger entries up to the summaries' last write number
    identify exactly which readings have been summarized. Later writes to those keys go to the
    archive's ``set_aside`` table. Other late readings are merged into their hourly summary on the
    next run.
    """

    def __init__(self, archive: Archive, summaries_path: str | None = None):
        """Store summaries under the archive directory unless ``summaries_path`` is given."""
        self.archive = archive
        self.hourly = Table(
            archive.table.spark,
            summaries_path or f"{archive.table.path}/hourly",
            f"series STRING, hour_start TIMESTAMP, {SUMMARY_SCHEMA}",
            merge=lambda df: df.groupBy("series", "hour_start").agg(*merge_summaries()),
        )
        self._pin_summaries(summaries_path)

    def apply(self, cutoff: datetime) -> None:
        """Write summaries of the readings before ``cutoff``, then delete those readings."""
        last_seen_write = self.archive.table.last_write()

        def drop_summarized(readings: DataFrame) -> DataFrame:
            entry_bound = self.hourly.next_number()
            is_retained = lit(True)
            if self.archive.table.last_write() == last_seen_write:
                # No new writes, so the latest entry holds exactly the remaining expired readings.
                entry_bound = entry_bound - 1
                is_retained = col("ts") >= instant(cutoff)
            summarized = self._counted(readings, cutoff, before=entry_bound)
            if summarized is not None:
                _append_set_aside_readings(
                    self.archive, summarized.where("seq > summarized_seq")
                )
                readings = anti_join_readings(readings, summarized)
            return readings.where(is_retained)

        self.summarize(cutoff)
        self.archive.rewrite_through(as_utc(cutoff).date(), drop_summarized)

    def summarize(self, cutoff: datetime) -> None:
        """Add the readings before ``cutoff`` to the summaries, skipping any already included."""
        files.make_folder(
            self.hourly.spark, f"{self.archive.summarized.path}/{self._pin}"
        )
        self._summarize_last_entry()
        readings = self._unsummarized(cutoff)
        write_number = self.archive.summarized.next_number()
        self.archive.summarized.append(
            sort_for_write(readings), write_number, arranged=True
        )
        self._add_summaries(readings, write_number)

    def read_raw(self) -> DataFrame:
        """Return the readings that have not been summarized."""
        end_sql = f"coalesce(unix_seconds(max(hour_start)) + {HOUR}, 0)"
        summaries_end = datetime.fromtimestamp(
            self.hourly.read().selectExpr(end_sql).first()[0], UTC
        )
        return self.archive.read_between(summaries_end, None).union(
            self._unsummarized(summaries_end)
        )

    def read_tiers(self) -> DataFrame:
        """Union the 'hourly' and 'raw' tiers, treating each raw reading as a one-value summary."""
        raw = self.read_raw().selectExpr(
            "'raw'", "series", "ts", "value", "value", "value", "1L"
        )
        hourly_columns = (
            "'hourly' AS tier",
            "series",
            "hour_start AS ts",
            *SUMMARY_COLUMNS,
        )
        return self.hourly.read().selectExpr(*hourly_columns).union(raw)

    def write_account(self, path: str, grains: Sequence[str] = GRAINS[2:]) -> DataFrame:
        """Write statistics across both tiers, with counts of summarized and set-aside readings."""
        tiers = self.read_tiers().selectExpr(
            "*", "if(tier = 'hourly', n, 0) AS summarised"
        )
        rejected = self.archive.set_aside.read().selectExpr(*_KEY, "true AS refused")
        combined = tiers.unionByName(rejected, allowMissingColumns=True)
        combined = combined.select("*", explode_periods(grains, "ts"))
        by_period = combined.groupBy("grain", "series", "period_start")
        counts = F.sum("summarised").alias("summarised"), count("refused").alias(
            "set_aside"
        )
        with enough_tasks(self.archive.summarized.read()):
            return _store_by_grain(by_period.agg(*merge_summaries(), *counts), path)

    def _pin_summaries(self, summaries_path: str | None) -> None:
        """Check that the summary table matches the ledger; any other table would miss readings."""
        spark = self.hourly.spark
        qualified_path = (
            files.qualify_path(spark, summaries_path) if summaries_path else ""
        )
        self._pin = f"summaries-{sha256(qualified_path.encode()).hexdigest()[:16]}"
        markers = set(files.find(spark, self.archive.summarized.path, "summaries-*"))
        if markers and self._pin not in markers and not self.hourly.last_write():
            raise ValueError(
                f"the summaries of this archive are not at {self.hourly.path}"
            )

    def _summarize_last_entry(self) -> None:
        entry = self.archive.summarized.last_write()
        if entry and entry.number >= self.hourly.next_number():
            keys = self.archive.summarized.read_last()
            readings = self.archive.read_dates_of(keys).join(keys, _KEY, "semi")
            self._add_summaries(readings, entry.number)

    def _add_summaries(self, readings: DataFrame, write_number: int) -> None:
        by_hour = readings.groupBy(
            "series", period_start("ts", HOUR).alias("hour_start")
        )
        with enough_tasks(self.archive.summarized.read_last()):
            self.hourly.append(by_hour.agg(*summarize()), write_number)

    def _counted(
        self, readings: DataFrame, end: datetime, before: int
    ) -> DataFrame | None:
        """Return the readings whose key is in a ledger entry numbered below ``before``.

        Adds a ``summarized_seq`` column, or returns None if nothing matches. ``readings`` must come
        from archive dates up to and including the date of ``end``.
        """
        if not self.archive.summarized.last_write(before):
            return None
        archive_keys = self.archive.keys_through(as_utc(end).date())
        ledger = self.archive.summarized.read_matching(archive_keys, before)
        ledger_keys = prefilter_by_bitmap(ledger, archive_keys).selectExpr(
            *_KEY, "seq AS summarized_seq"
        )
        summarized = materialize(
            prefilter_by_bitmap(readings, ledger).join(ledger_keys, _KEY)
        )
        return None if summarized.isEmpty() else summarized

    def _unsummarized(self, end: datetime) -> DataFrame:
        readings = self.archive.read_between(None, end)
        summarized = self._counted(readings, end, before=self.hourly.next_number())
        return (
            readings if summarized is None else anti_join_readings(readings, summarized)
        )
