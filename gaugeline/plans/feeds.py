"""Batch queries on the stored live feed, aggregated by time slot."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.analytics.sequences import arrival_lags
from gaugeline.operators import slots
from gaugeline.plans.inputs import SLOTS_SQL, SUMMARY_AGGREGATES_SQL
from gaugeline.sources.datasets import read_table


def slot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into a mergeable summary per series and arrival-time slot."""
    return slots.slot_summaries(read_table(spark, data_dir, "live_readings"))


SLOT_SUMMARY_SQL = f"WITH {SLOTS_SQL} SELECT series, slot, {SUMMARY_AGGREGATES_SQL} FROM arrived GROUP BY ALL"


def slot_first_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and first reading of each slot, as a spot check."""
    return slots.first_readings(read_table(spark, data_dir, "live_readings"))


SLOT_FIRST_READING_SQL = f"""
    WITH {SLOTS_SQL}
    SELECT slot, count(*) OVER (PARTITION BY slot) AS n, seq, series, ts, value
    FROM arrived QUALIFY seq = min(seq) OVER (PARTITION BY slot)
"""


def _count_readings_per_slot(feed: DataFrame, span: slots.Span) -> DataFrame:
    return slots.count_per_slot(
        slots.assign_slots(feed).selectExpr("slot", "1L AS n"), span, "n"
    )


def slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per slot across all series, including empty slots."""
    feed = read_table(spark, data_dir, "live_readings")
    return _count_readings_per_slot(feed, slots.arrival_span(feed))


SLOT_COUNTS_SQL = f"""
    WITH {SLOTS_SQL}
    SELECT slot, count(value) AS n FROM slots LEFT JOIN arrived USING (slot) GROUP BY ALL
"""


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative reading count at the end of each slot."""
    feed = read_table(spark, data_dir, "live_readings")
    span = slots.arrival_span(feed)
    return slots.with_running_total(_count_readings_per_slot(feed, span), span)


RUNNING_TOTAL_SQL = f"""
    SELECT *, (sum(n) OVER (ORDER BY slot))::BIGINT AS running_total FROM ({SLOT_COUNTS_SQL})
"""


def arrival_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lag statistics and out-of-order counts for each sensor."""
    return arrival_lags(read_table(spark, data_dir, "live_readings"))


ARRIVAL_LAG_STATS_SQL = """
    WITH lags AS (
        SELECT series, epoch_us(arrived_at) - epoch_us(ts) AS us,
            ts < lag(ts) OVER (PARTITION BY series ORDER BY seq) AS backward
        FROM live_readings WHERE series IS NOT NULL AND ts IS NOT NULL)
    SELECT series, count(*) AS n, min(us) AS min_lag_us, quantile_disc(us, 0.5) AS median_lag_us,
        max(us) AS max_lag_us, count(*) FILTER (us > 120000000) AS late,
        count(*) FILTER (us < 0) AS ahead, count(*) FILTER (backward) AS out_of_order
    FROM lags GROUP BY ALL
"""
