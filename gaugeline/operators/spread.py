"""Partitioning and parallelism helpers for workloads much larger than their input size suggests."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, spark_partition_id, struct

from gaugeline.session import get_shuffle_partitions, using_settings
from gaugeline.sources.scratch import scratch_tables

PAGE_ROWS = 8192
TASK_ROWS_SETTING = "spark.gaugeline.taskRows"

_DEFAULT_TASK_ROWS = 500_000
# Rewriting the input only pays off once a scan task exceeds this multiple of its target row count.
_SCAN_OVERLOAD_FACTOR = 4
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_MAX_FILE_RECORDS_SETTING = "spark.sql.files.maxRecordsPerFile"
_BYPASS_MERGE_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
_ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per sort or aggregation task. This never affects results."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks needed. Runs a count, so ``rows`` should be stored or cached."""
    return -(-rows.count() // get_rows_per_task(rows.sparkSession))


def in_ranges(rows: DataFrame, tasks: int, *order: str) -> DataFrame:
    """Range-partition rows by ``order`` into ``tasks`` partitions.

    To avoid idle cores, Spark chooses the number unless ``tasks`` exceeds the default parallelism.
    """
    if tasks > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartitionByRange(tasks, *order)
    return rows.repartitionByRange(*order)


@contextmanager
def enough_scan_tasks(rows: DataFrame) -> Iterator[int]:
    """Yield the estimated task count for ``rows`` and temporarily raise scan parallelism to match.

    Spark splits files by compressed size, and a task that feeds a wide shuffle buffers all its rows
    in memory. Row groups are never split. Small inputs leave the session settings unchanged.
    """
    spark = rows.sparkSession
    tasks = estimate_task_count(rows)
    min_partitions = int(
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    with using_settings(
        spark, {_MIN_PARTITIONS_SETTING: str(tasks)} if tasks > min_partitions else {}
    ):
        yield tasks


@contextmanager
def in_small_scans(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield ``rows`` in scan partitions small enough to shuffle, and the estimated task count.

    If row groups are too large for :func:`enough_scan_tasks` to help, the rows are first rewritten
    to small temporary files, which are deleted when the context exits.
    """
    spark = rows.sparkSession
    with enough_scan_tasks(rows) as tasks:
        if not _would_buffer_too_much(rows, tasks):
            yield rows, tasks
            return
        with scratch_tables(spark) as store:
            with using_settings(
                spark, {_MAX_FILE_RECORDS_SETTING: str(get_rows_per_task(spark))}
            ):
                staged = store(rows)
            yield staged, tasks


def _would_buffer_too_much(rows: DataFrame, tasks: int) -> bool:
    """Check whether an oversized scan partition would feed a shuffle wide enough to buffer it."""
    spark = rows.sparkSession
    bypass_threshold = int(spark.conf.get(_BYPASS_MERGE_SETTING, "200"))
    if (
        tasks <= _SCAN_OVERLOAD_FACTOR
        or max(tasks, get_shuffle_partitions(spark)) <= bypass_threshold
    ):
        return False
    partition_sizes = rows.groupBy(spark_partition_id()).count()
    return not partition_sizes.where(
        col("count") > _SCAN_OVERLOAD_FACTOR * get_rows_per_task(spark)
    ).isEmpty()


@contextmanager
def enough_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily scale scan and shuffle parallelism with the row count to limit task size."""
    spark = rows.sparkSession
    with enough_scan_tasks(rows) as tasks:
        settings = {
            "spark.sql.shuffle.partitions": str(
                max(tasks, get_shuffle_partitions(spark))
            ),
            _ADVISORY_SIZE_SETTING: spark.conf.get(_ADVISORY_SIZE_SETTING, None)
            or "16m",
        }
        with using_settings(spark, settings):
            yield


def repartition_by_hash(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` with an explicit count, so AQE won't coalesce small partitions."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_if_underutilized(
    rows: DataFrame, key: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` only if the scan would leave at least half the cores idle.

    A streaming DataFrame has no partition count, so pass a batch read of its files as ``scan``.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if scan is None else scan).rdd.getNumPartitions()
    return rows.repartition(cores, key) if 2 * num_partitions <= cores else rows


def explode_count(
    rows: DataFrame, key: str, count: Column, index_col: str
) -> DataFrame:
    """Repeat each row ``count`` times, adding a zero-based index in ``index_col``.

    Rows are exploded into pages, repartitioned by ``key`` and page, and then exploded in full.
    This distributes a very large count across all tasks and avoids building large arrays.
    """
    # The bound must also be valid for a count of 0, as constant folding runs before the filter.
    page_starts = expr(f"explode(sequence(0L, greatest(_count - 1, 0), {PAGE_ROWS}L))")
    pages = rows.withColumn("_count", count.cast("long")).where("_count > 0")
    pages = pages.withColumn("_page", page_starts)
    indices = expr(f"explode(sequence(_page, least(_page + {PAGE_ROWS}, _count) - 1))")
    return (
        repartition_by_hash(pages, key, "_page")
        .withColumn(index_col, indices)
        .drop("_count", "_page")
    )


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. A
    single-row outer generator acts as an optimization barrier without changing the result.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    computed = rows.withColumn("_computed", array(fields))
    return computed.selectExpr("* EXCEPT (_computed)", "inline_outer(_computed)")
