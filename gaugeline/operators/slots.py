"""Slots: tumbling windows, indexed from the epoch, for feed aggregation and rule evaluation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct

from gaugeline.functions.summaries import summarize
from gaugeline.functions.time import SLOT_SECONDS, period_index
from gaugeline.operators.readings import filter_valid_readings
from gaugeline.operators.spread import PAGE_ROWS


@dataclass(frozen=True)
class Span:
    """An inclusive range of slots from ``first`` to ``last``; empty if ``last < first``."""

    first: int
    last: int

    def __len__(self) -> int:
        return max(0, self.last - self.first + 1)


def arrival_span(feed: DataFrame, seconds: int = SLOT_SECONDS) -> Span:
    """Return the slot range from a feed's first arrival to its last, including invalid rows."""
    bounds = (period_index(agg_fn("arrived_at"), seconds) for agg_fn in (F.min, F.max))
    first, last = feed.agg(*bounds).first()
    return Span(0, -1) if first is None else Span(first, last)


def assign_slots(
    feed: DataFrame, by: str = "arrived_at", seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Return the feed's valid readings with a ``slot`` derived from the timestamp column ``by``."""
    readings = filter_valid_readings(feed).where(col(by).isNotNull())
    return readings.withColumn("slot", period_index(by, seconds))


def slot_summaries(
    feed: DataFrame,
    by: str = "arrived_at",
    seconds: int = SLOT_SECONDS,
    wide: bool = False,
) -> DataFrame:
    """Aggregate the feed to one summary row per series and slot, regardless of volume.

    A sum that overflows 64 bits raises an error unless ``wide`` is set.
    """
    return (
        assign_slots(feed, by, seconds).groupBy("series", "slot").agg(*summarize(wide))
    )


def first_readings(feed: DataFrame, seconds: int = SLOT_SECONDS) -> DataFrame:
    """Return the reading count and the first reading to arrive in each slot."""
    first = min_by(struct("seq", "series", "ts", "value"), "seq").alias("first")
    slots = (
        assign_slots(feed, seconds=seconds)
        .groupBy("slot")
        .agg(count("*").alias("n"), first)
    )
    return slots.select("slot", "n", "first.*")


def count_per_slot(rows: DataFrame, span: Span, *count_cols: str) -> DataFrame:
    """Sum ``count_cols`` per slot, filling the span's empty slots with 0."""
    all_slots = rows.sparkSession.range(span.first, span.first + len(span)).toDF("slot")
    padded = rows.select("slot", *count_cols).unionByName(
        all_slots, allowMissingColumns=True
    )
    sums = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols)
    return padded.groupBy("slot").agg(*sums)


def with_running_total(counts: DataFrame, span: Span, carried: int = 0) -> DataFrame:
    """Add ``running_total``: the cumulative sum of ``n`` by slot, starting from ``carried``.

    The sum is computed within each page of slots, then offset by the total of the preceding pages.
    """
    paged = counts.withColumn("page", expr(f"(slot - ({span.first})) div {PAGE_ROWS}"))
    total = F.sum("n").over(Window.partitionBy("page").orderBy("slot")) + carried
    if len(span) > PAGE_ROWS:
        page_totals = paged.groupBy("page").agg(F.sum("n").alias("size"))
        offsets = page_totals.selectExpr(
            "page", "sum(size) OVER (ORDER BY page) - size AS shift"
        )
        paged = paged.join(offsets, "page")
        total = total + col("shift")
    return paged.select(*counts.columns, total.alias("running_total"))
