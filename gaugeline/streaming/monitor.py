"""Evaluate alert rules on a stream.

Spark's windowed aggregation reduces the stream to one summary per series and slot, and emits each
slot once, when it is complete. The batch operators then evaluate each micro-batch of completed
slots, together with the few earlier summaries still inside a rule's window. Rules are evaluated
over a span of slots rather than per key, so silence alerts fire even for a series with no rows.

State carried between micro-batches is versioned by batch ID and read as of the previous batch.
Replays are therefore idempotent: a retried batch sees the same state and writes no duplicates.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, window

from gaugeline.alerting import incidents
from gaugeline.alerting.rules import BUILT_IN_RULES, RuleBook, store_rules
from gaugeline.alerting.windows import RESULT_SCHEMA, judge
from gaugeline.functions.summaries import summarize
from gaugeline.functions.time import period_index
from gaugeline.operators.salting import salted_join
from gaugeline.operators.scans import exclusive_prefix_max, prefix_scan
from gaugeline.operators.slots import Span, count_per_slot, with_running_total
from gaugeline.operators.spread import PAGE_ROWS
from gaugeline.streaming.ingest import AHEAD_SECONDS, LATE_SECONDS, flag_late_and_early
from gaugeline.streaming.job import BatchHandler, Reader, StreamJob

log = logging.getLogger(__name__)

Listener = Callable[[DataFrame, Span, int], None]

_PROGRESS_SCHEMA = "slot BIGINT, n BIGINT, rejected BIGINT, running_total BIGINT"
_RETAINED_VERSIONS = 16
# A broadcast join would collect one row per rule on the driver in every micro-batch.
_RULE_JOIN_HINT = "shuffle_hash"


class SlotStream:
    """Delivers a stream's completed slots to listeners in contiguous spans.

    Rows without a reading are aggregated under a null series so that they still advance time.
    """

    def __init__(self, job: StreamJob, events: DataFrame, lag_seconds: int = 0):
        """``events`` has ``series, value, at`` and ``is_arrival`` (``at`` is an arrival time)."""
        self.job = job
        self._look_back: DataFrame | None = None
        self._listeners: list[Listener] = []
        slot_seconds = job.options.slot_seconds
        summaries = (
            job.with_clock(events, "at", lag_seconds, keep_ticks=True)
            .groupBy("series", window("at", f"{slot_seconds} seconds"))
            .agg(
                # Use a wide sum: an overflow would fail the same micro-batch on every restart.
                *summarize(wide=True),
                count_if("is_arrival").alias("arrivals"),
                # Only an arrival or a tick starts a slot, since a sensor's clock may run ahead.
                expr("bool_or(is_arrival IS NOT FALSE) AS has_begun"),
            )
            .withColumn("slot", period_index("window.start", slot_seconds))
            .drop("window")
        )
        self._carried = job.table("open_windows", summaries.schema)
        job.each_batch("slots", summaries, self._advance)

    @classmethod
    def by_arrival(cls, job: StreamJob, feed: DataFrame) -> "SlotStream":
        """Assign readings to slots by arrival time."""
        return cls._of_arrivals(
            job, job.admit(feed), "series IS NOT NULL AND value IS NOT NULL"
        )

    @classmethod
    def of_messages(
        cls, job: StreamJob, decoded: DataFrame, also: BatchHandler | None = None
    ) -> "SlotStream":
        """Assign decoded readings to slots by arrival time; ``also`` receives all messages."""
        return cls._of_arrivals(
            job, job.admit(decoded, also, cache=True), "failed_at IS NULL"
        )

    @classmethod
    def _of_arrivals(cls, job: StreamJob, df: DataFrame, is_valid: str) -> "SlotStream":
        reading_exprs = (
            f"if({is_valid}, {name}, NULL) AS {name}" for name in ("series", "value")
        )
        return cls(
            job, df.selectExpr(*reading_exprs, "arrived_at AS at", "true AS is_arrival")
        )

    @classmethod
    def by_sensor_time(cls, job: StreamJob, feed: DataFrame) -> "SlotStream":
        """Assign on-time readings to slots by event time; arrival times still set the span."""
        stack_expr = """
            stack(2, series, value, if(set_aside IS NULL, ts, NULL), false,
                     NULL, NULL, arrived_at, true) AS (series, value, at, is_arrival)
        """
        events = (
            flag_late_and_early(job, feed)
            .selectExpr(stack_expr)
            .where("at IS NOT NULL")
        )
        return cls(job, events, LATE_SECONDS + AHEAD_SECONDS)

    def listen(self, listener: Listener, rules: DataFrame | None = None) -> None:
        """Call ``listener(summaries, span, batch_id)`` for each new span.

        The summaries cover the span plus the lookback windows of ``rules``.
        """
        self._listeners.append(listener)
        if rules is not None:
            windows = rules.select("series", "window_size")
            self._look_back = (
                windows if self._look_back is None else self._look_back.union(windows)
            )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self._carried.read(before=batch_id).withColumn("is_new", lit(False))
        state_df = state_df.union(batch_df.withColumn("is_new", lit(True)))
        previous_slot, first_slot, last_slot = (
            state_df.where("has_begun")
            .selectExpr("max(if(is_new, NULL, slot))", "min(slot)", "max(slot)")
            .first()
        )
        summaries = state_df.drop("is_new")
        if last_slot != previous_slot:
            span = Span(
                first_slot if previous_slot is None else previous_slot + 1, last_slot
            )
            for listener in self._listeners:
                listener(summaries, span, batch_id)
            summaries = self._still_needed(summaries, last_slot)
        self._carried.replace(summaries.hint("rebalance"), batch_id)
        self._carried.discard_own_superseded(_RETAINED_VERSIONS)

    def _still_needed(self, summaries: DataFrame, last_slot: int) -> DataFrame:
        """Retain the summaries future windows need, and ``last_slot`` as a progress marker."""
        if self._look_back is None:
            return summaries.where(f"slot >= {last_slot}")
        max_windows = self._look_back.groupBy("series").agg(
            F.max("window_size").alias("longest")
        )
        joined = summaries.join(max_windows.hint(_RULE_JOIN_HINT), "series", "left")
        return joined.where(f"slot + coalesce(longest, 1) > {last_slot}").drop(
            "longest"
        )


def report_progress(slots: SlotStream) -> Reader:
    """Write per-slot reading and reject counts, and a running reading total, to ``progress``."""
    progress = slots.job.table("progress", _PROGRESS_SCHEMA)

    def append_counts(summaries: DataFrame, span: Span, batch_id: int) -> None:
        [previous_total] = (
            progress.read_last(before=batch_id).agg(F.max("running_total")).first()
        )
        current = summaries.where(col("slot").between(span.first, span.last))
        series_counts = current.selectExpr("slot", "n", "arrivals - n AS rejected")
        slot_counts = count_per_slot(series_counts, span, "n", "rejected")
        progress.append(
            with_running_total(slot_counts, span, previous_total or 0), batch_id
        )
        if log.isEnabledFor(logging.INFO):
            n, total = (
                progress.read_last().agg(F.sum("n"), F.max("running_total")).first()
            )
            log.info(
                "slots %d to %d: %d readings, %d so far",
                span.first,
                span.last,
                n,
                total,
            )
        progress.tidy(slots.job.options.upserts_per_compaction)

    slots.listen(append_counts)
    return progress.read


class RuleMonitor:
    """Evaluates a set of rules at every completed slot and writes the requested output tables."""

    def __init__(
        self,
        slots: SlotStream,
        validated_rules: DataFrame,
        book: RuleBook = BUILT_IN_RULES,
    ):
        """Materialize the validated rules once in the job's ``rules`` table."""
        self._slots = slots
        self._job = slots.job
        self._book = book
        self._outputs: list[Listener] = []
        self._rules = store_rules(validated_rules, self._job.path("rules"))
        slots.listen(self._judge, self._rules)

    def results(self) -> Reader:
        """Append every result, including 'ok' results, to a ``results`` table.

        A ``sum_value`` that overflows 64 bits is stored as null; the mean and status stay correct.
        """
        table = self._job.table("results", RESULT_SCHEMA)

        def append_results(results: DataFrame, _: Span, batch_id: int) -> None:
            sum_as_long = col("sum_value").try_cast("long")
            self._job.store(
                table, results.withColumn("sum_value", sum_as_long), batch_id
            )

        self._outputs.append(append_results)
        return table.read

    def status_and_notifications(self) -> tuple[Reader, Reader]:
        """Keep each rule's latest result in ``status``; append each change to ``notifications``."""
        status = self._job.table("status", incidents.STATUS_SCHEMA)
        notifications = self._job.table("notifications", incidents.CHANGE_SCHEMA)

        def update_status(results: DataFrame, span: Span, batch_id: int) -> None:
            runs = incidents.with_status_runs(
                results, status.read(before=batch_id).hint(_RULE_JOIN_HINT)
            )
            boundary_rows = runs.where(f"slot IN (since_slot, {span.last})").persist()
            try:
                self._job.store(
                    notifications, incidents.status_changes(boundary_rows), batch_id
                )
                status.replace(incidents.latest_status(boundary_rows, span), batch_id)
            finally:
                boundary_rows.unpersist()
            status.discard_own_superseded(_RETAINED_VERSIONS)

        self._outputs.append(update_status)
        return status.read, notifications.read

    def dead_slot_results(self) -> Reader:
        """Append the results of slots with no arrivals to a ``dead_slots`` table.

        The ``dead_slots`` column counts the consecutive empty slots so far.
        """
        schema = "rule_id LONG, series STRING, slot LONG, dead_slots LONG, n LONG, status STRING"
        table = self._job.table("dead_slots", schema)
        last_active = self._job.table("heard", "slot LONG")

        def append_dead_slots(summaries: DataFrame, span: Span, batch_id: int) -> None:
            [last_active_slot] = (
                last_active.read(before=batch_id).agg(F.max("slot")).first()
            )
            current = summaries.where(col("slot").between(span.first, span.last))
            base_slot = span.first - 1 if last_active_slot is None else last_active_slot
            slots = count_per_slot(current, span, "arrivals")
            slots = slots.withColumn("age", col("slot") - base_slot)
            page = expr(f"age div {PAGE_ROWS}")
            last_active_offset = exclusive_prefix_max(expr("if(arrivals > 0, age, 0)"))
            slots = prefix_scan(slots, [], page, ["age"], heard=last_active_offset)
            dead_slots = slots.where("arrivals = 0").selectExpr(
                "slot", "age - heard AS dead_slots"
            )
            if not dead_slots.isEmpty():
                results = judge(
                    summaries, self._rules, span, self._book, _RULE_JOIN_HINT
                )
                self._job.store(
                    table,
                    salted_join(results, dead_slots, ["slot"], "rule_id"),
                    batch_id,
                )
            last_active_expr = (
                f"coalesce(max(if(arrivals > 0, slot, NULL)), {base_slot}) AS slot"
            )
            last_active.replace(current.selectExpr(last_active_expr), batch_id)
            last_active.discard_own_superseded(_RETAINED_VERSIONS)

        self._slots.listen(append_dead_slots)
        return table.read

    def _judge(self, summaries: DataFrame, span: Span, batch_id: int) -> None:
        if self._outputs:
            results = judge(summaries, self._rules, span, self._book, _RULE_JOIN_HINT)
            for output in self._outputs:
                output(results, span, batch_id)
