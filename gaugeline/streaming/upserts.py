"""Continuously upserted tables that accept arbitrarily late readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, floor, lit, max_by, struct

from gaugeline.functions.summaries import describe, merge_summaries, summarize
from gaugeline.functions.time import DAY, HOUR, period_index
from gaugeline.operators.readings import COMPLETE, filter_valid_readings
from gaugeline.operators.sieve import prefilter_by_bitmap
from gaugeline.operators.slots import slot_summaries
from gaugeline.operators.spread import in_ranges, estimate_task_count
from gaugeline.schemas import READING_SCHEMA, SUMMARY_SCHEMA
from gaugeline.sources.tables import PartitionedTable, Table, Transform, keep_latest_by
from gaugeline.streaming.job import Reader, StreamJob


def tile_table(job: StreamJob) -> Table:
    """Return the output table of :func:`series_tiles`, readable while the job runs elsewhere."""
    schema = (
        "series STRING, n BIGINT, min_value BIGINT, max_value BIGINT, avg_value DOUBLE, "
        "latest_value BIGINT, latest_ts TIMESTAMP, latest_arrived_at TIMESTAMP"
    )
    return job.table("tiles", schema, merge=keep_latest_by(["series"], "n"))


def summary_table(job: StreamJob) -> PartitionedTable:
    """Return the output table of :func:`upsert_slot_summaries`."""

    def merge(partial_summaries: DataFrame) -> DataFrame:
        return partial_summaries.groupBy("day", "series", "slot").agg(
            *merge_summaries()
        )

    return _day_partitioned_table(
        job,
        "summaries",
        f"series STRING, slot BIGINT, {SUMMARY_SCHEMA}",
        merge,
        "series",
    )


def hourly_table(job: StreamJob) -> PartitionedTable:
    """Return the output table of :func:`hourly_rollup`; ``batch`` tracks each row's last update."""
    schema = f"series STRING, hour_start TIMESTAMP, {SUMMARY_SCHEMA}, replaced BIGINT, batch BIGINT"
    keep_latest = keep_latest_by(["day", "series", "hour_start"], "batch")
    return _day_partitioned_table(job, "hourly", schema, keep_latest, "series")


def _day_partitioned_table(
    job: StreamJob, name: str, schema: str, merge: Transform, *sort_cols: str
) -> PartitionedTable:
    """Return a table partitioned by epoch ``day``, splitting large days by ``sort_cols`` ranges."""

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return df.repartitionByRange("day", *sort_cols).sortWithinPartitions(
            "day", *sort_cols
        )

    full_schema = f"{schema}, day BIGINT"
    return PartitionedTable(
        job.spark, job.path(name), full_schema, ["day"], merge, repartition_and_sort
    )


def series_tiles(job: StreamJob, feed: DataFrame) -> Reader:
    """Upsert one tile per series: its latest arrival and its statistics since the stream began."""
    latest = F.max(struct("arrived_at", "seq", "ts", "value")).alias("latest")
    tiles = filter_valid_readings(feed).groupBy("series").agg(*describe(), latest)
    tiles = tiles.selectExpr(
        "* EXCEPT (latest)",
        *(f"latest.{f} AS latest_{f}" for f in ("value", "ts", "arrived_at")),
    )
    table = tile_table(job)
    job.each_batch(
        "tiles", tiles, lambda df, batch_id: job.store(table, df, batch_id), "update"
    )
    return table.read


def upsert_slot_summaries(job: StreamJob, readings: DataFrame) -> Reader:
    """Upsert a summary per series and event-time (``ts``) slot.

    Slots never close, so streaming state would grow without bound. Summaries are mergeable, so
    each micro-batch appends partial summaries to the table and the stream stays stateless.
    """
    table = summary_table(job)
    slot_seconds = job.options.slot_seconds
    day = floor(col("slot") * slot_seconds / DAY)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.store(
            table,
            slot_summaries(batch_df, "ts", slot_seconds).withColumn("day", day),
            batch_id,
        )

    job.each_batch("summaries", readings.select("series", "ts", "value"), upsert_batch)
    return lambda: table.read().drop("day")


def hourly_rollup(job: StreamJob, writes: DataFrame) -> Reader:
    """Maintain hourly statistics for a stream of archive writes that may overwrite earlier values.

    An overwritten value can't be retracted from a minimum, so the hours a micro-batch affects are
    recomputed from a ledger of all readings. The ledger is partitioned by day and sorted by hour,
    so only those days are listed and only that hour range is read. A few late writes can extend
    the range over all history, so unaffected series and hours are filtered out before the shuffle.
    """
    schema = f"{READING_SCHEMA}, seq BIGINT, writes BIGINT, hour BIGINT"
    ledger = _day_partitioned_table(
        job, "ledger", schema, _merge_ledger_entries, "hour", "series", "ts"
    )
    statistics = hourly_table(job)

    def refresh_rollup(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = _merge_ledger_entries(batch_df.withColumn("writes", lit(1)))
        deduplicated = deduplicated.sortWithinPartitions("day", "hour", "series", "ts")
        ledger.append(deduplicated, batch_id, arranged=True)
        updates = ledger.read_last()
        entries = updates.withColumn("touched", lit(True))
        if ledger.last_write(before=batch_id):
            min_hour, max_hour = updates.agg(F.min("hour"), F.max("hour")).first()
            existing = ledger.read_matching(updates, before=batch_id, merged=False)
            existing = prefilter_by_bitmap(
                existing.where(col("hour").between(min_hour, max_hour)), updates
            )
            entries = entries.unionByName(existing.withColumn("touched", lit(False)))
        refreshed = _recompute_affected_hours(
            entries, estimate_task_count(updates)
        ).selectExpr("*", f"{batch_id}L AS batch")
        statistics.append(refreshed, batch_id, arranged=True)
        # Compact last: this batch must stay the ledger's last write until the statistics are saved.
        for table in (ledger, statistics):
            table.tidy(job.options.upserts_per_compaction)

    job.each_batch("hourly", writes.where(COMPLETE), refresh_rollup)
    return lambda: statistics.read().drop("batch", "day")


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by series and timestamp, keeping the latest write and the write count."""
    merged = entries.groupBy("series", "ts").agg(*_ledger_aggregates())
    return merged.withColumns(
        {"day": period_index("ts", DAY), "hour": period_index("ts", HOUR)}
    )


def _ledger_aggregates() -> list[Column]:
    return [
        max_by("value", "seq").alias("value"),
        F.max("seq").alias("seq"),
        F.sum("writes").alias("writes"),
    ]


def _recompute_affected_hours(entries: DataFrame, n_tasks: int) -> DataFrame:
    """Deduplicate, aggregate and sort the hours that have a ``touched`` entry, in one shuffle."""
    group_keys = ["day", "series", "hour"]
    readings = in_ranges(entries, n_tasks, *group_keys).groupBy(*group_keys, "ts")
    return (
        readings.agg(*_ledger_aggregates(), bool_or("touched").alias("touched"))
        .groupBy(*group_keys)
        .agg(
            *summarize(),
            expr("sum(writes - 1) AS replaced"),
            bool_or("touched").alias("new"),
        )
        .where("new")
        .selectExpr("*", f"timestamp_seconds(hour * {HOUR}) AS hour_start")
        .sortWithinPartitions("day", "series", "hour_start")
    )
