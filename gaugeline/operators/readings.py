"""Filter, deduplicate and repartition raw writes and feeds into readings for analysis."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, xxhash64

from gaugeline.functions.time import instant
from gaugeline.operators.spread import in_ranges, get_rows_per_task, estimate_task_count

COMPLETE = "series IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL"

_SAMPLES_PER_TASK = 32


def filter_valid_readings(feed: DataFrame) -> DataFrame:
    """Return the feed rows with a non-null series and value, keeping duplicates."""
    return feed.where("series IS NOT NULL AND value IS NOT NULL")


def latest_writes(
    writes: DataFrame, *extra: Column, keeping: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate writes by series and timestamp, keeping the one with the highest ``seq``.

    Returns ``series, ts, value, seq``. Null values never overwrite existing ones. ``extra``
    aggregates cover all complete writes for a key. Unlike a ranking window, the aggregation reduces
    duplicates before the shuffle. ``keeping`` lists additional columns to retain, which must be
    functionally dependent on series and timestamp.
    """
    latest_exprs = [max_by("value", "seq").alias("value"), F.max("seq").alias("seq")]
    return (
        writes.where(COMPLETE)
        .groupBy(*keeping, "series", "ts")
        .agg(*latest_exprs, *extra)
    )


def repartition_by_key_range(
    writes: DataFrame, tasks: int | None = None, **leading_cols: Column
) -> DataFrame:
    """Add ``leading_cols`` and range-partition the writes by those columns, series and timestamp.

    :func:`latest_writes` then needs no extra shuffle and keeps adjacent keys colocated. A single
    key can't span partitions, so hot keys are deduplicated first. If ``tasks`` is omitted, it is
    estimated by counting the writes.
    """
    tasks = estimate_task_count(writes) if tasks is None else tasks
    rows = writes.where(COMPLETE).select("series", "ts", "value", "seq")
    if tasks > 1:
        rows = _deduplicate_hot_keys(rows)
    return in_ranges(
        rows.withColumns(leading_cols), tasks, *leading_cols, "series", "ts"
    )


def _deduplicate_hot_keys(writes: DataFrame) -> DataFrame:
    """Keep only the latest write for each hot key.

    A key is hot if sampling suggests it exceeds half the target rows per task, so there are at most
    about two per task. Other writes pass through unaggregated, since a hash table of their keys
    would grow with the log. Hash collisions are harmless: the colliding key is deduplicated early.
    """
    rows_per_task = get_rows_per_task(writes.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    key_hash = xxhash64("series", "ts")
    sample_counts = (
        writes.select("series", "ts").sample(fraction, seed=0).groupBy(key_hash).count()
    )
    hot_hashes = [
        h
        for h, _ in sample_counts.where(
            col("count") > fraction * rows_per_task / 2
        ).collect()
    ]
    if not hot_hashes:
        return writes
    is_hot_key = key_hash.isin(hot_hashes)
    return writes.where(~is_hot_key).unionByName(
        latest_writes(writes.where(is_hot_key))
    )


def filter_date_range(
    readings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the readings between two UTC dates, both inclusive."""
    start = instant(start_date)
    end = instant(end_date + timedelta(days=1))
    return readings.where((col("ts") >= start) & (col("ts") < end))
