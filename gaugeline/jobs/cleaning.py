"""Data quality checks that split the archive into a clean copy for dashboards and a quarantine."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    lit,
    pmod,
    struct,
    xxhash64,
)

from gaugeline.analytics.distributions import robust_outliers
from gaugeline.analytics.quality import detect_error_codes
from gaugeline.analytics.rollups import reading_date
from gaugeline.analytics.sequences import constant_runs
from gaugeline.functions.summaries import MAX
from gaugeline.operators.blocks import split_groups
from gaugeline.operators.salting import lookup_join
from gaugeline.operators.sieve import anti_join_readings
from gaugeline.operators.spread import enough_tasks
from gaugeline.sources.archive import Archive
from gaugeline.sources.scratch import materialize, scratch_tables
from gaugeline.sources.tables import Transform, store

# The (failed, passed) readings of a quality check.
CheckResult = tuple[DataFrame, DataFrame]

_KEY = ["series", "ts"]
_COLUMNS = [*_KEY, "value", "seq"]
_MIN_STUCK_READINGS = 8
# Hash series into buckets so the set with stuck runs is always small enough to broadcast.
_SERIES_BUCKETS = 2**20


def _check_sparse_dates(readings: DataFrame) -> CheckResult:
    """Reject readings from dates on which fewer than 10% of all series report."""
    readings = readings.select("*", reading_date())
    daily_counts = readings.groupBy("reading_date").agg(
        count_distinct("series").alias("reporting")
    )
    sparse_dates = daily_counts.where(
        10 * col("reporting") < readings.select("series").distinct().count()
    )
    return _split_by_blocklist(readings, sparse_dates, "reading_date")


def _check_error_codes(readings: DataFrame) -> CheckResult:
    """Reject readings whose value is an error code anywhere in the fleet."""
    return _split_by_blocklist(readings, detect_error_codes(readings), "value")


def _split_by_blocklist(
    readings: DataFrame, blocklist: DataFrame, join_key: str
) -> CheckResult:
    blocklist = blocklist.selectExpr(join_key, "true AS is_listed")
    flagged = lookup_join(readings, blocklist, [join_key], struct(*_KEY), "left")
    return flagged.where("is_listed"), flagged.where("is_listed IS NULL").select(
        _COLUMNS
    )


def _split_by_detector(find: Transform, readings: DataFrame) -> CheckResult:
    failed = materialize(find(readings).select(*_KEY, "value").hint("rebalance"))
    return failed, anti_join_readings(readings, failed)


def _find_stuck_readings(readings: DataFrame) -> DataFrame:
    """Return all but the first reading of each long run of a constant nonzero value."""
    runs = materialize(constant_runs(readings, _MIN_STUCK_READINGS).where("value != 0"))
    bucket = pmod(xxhash64("series"), _SERIES_BUCKETS)
    stuck_buckets = broadcast(runs.select(bucket.alias("lot")).distinct())
    candidates = readings.join(stuck_buckets, bucket == col("lot"), "semi")
    # Place each run's marker just after its first reading so that reading isn't flagged.
    markers = runs.selectExpr(
        "series", "timestamp_micros(unix_micros(first_ts) + 1) ts", "last_ts"
    )
    with_markers = candidates.select(*_KEY, "value").unionByName(
        markers, allowMissingColumns=True
    )
    with_run_end = split_groups(with_markers, ["series"], "ts").running(
        {"last_ts": MAX}
    )
    return with_run_end.where("ts <= last_ts AND value IS NOT NULL")


QUALITY_CHECKS = {
    "broken_clock": _check_sparse_dates,
    "error_code": _check_error_codes,
    "stuck": partial(_split_by_detector, _find_stuck_readings),
    "outlier": partial(_split_by_detector, robust_outliers),
}


def clean_readings(
    readings: DataFrame, clean_archive: Archive, quarantine_path: str
) -> DataFrame:
    """Overwrite ``clean_archive`` with the readings that pass all quality checks.

    Expects ``series, ts, value, seq`` rows with unique keys. ``QUALITY_CHECKS`` run in order, each
    on the rows that passed the earlier checks, so that error codes can't mask outliers. Failed rows
    overwrite the table at ``quarantine_path``, which is returned; its ``quality`` column names the
    check that each row failed.
    """
    with scratch_tables(readings.sparkSession) as write_scratch:
        # This sort order gives the best compression for the scratch table and the checks' shuffles.
        passed, failures = (
            write_scratch(readings.select(_COLUMNS).sortWithinPartitions(_KEY)),
            [],
        )
        with enough_tasks(passed):
            for name, check in QUALITY_CHECKS.items():
                failed, passed = check(passed)
                failures.append(
                    failed.select(*_KEY, "value", lit(name).alias("quality"))
                )
            clean_archive.table.replace(passed)
            return store(reduce(DataFrame.union, failures), quarantine_path)
