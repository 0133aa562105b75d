"""Archive of all readings, keyed by series and timestamp and partitioned by date."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.functions.time import as_utc, calendar_keys, instant, utc_date
from gaugeline.operators.readings import repartition_by_key_range, latest_writes
from gaugeline.operators.spread import in_ranges, in_small_scans, estimate_task_count
from gaugeline.sources import files
from gaugeline.sources.tables import PartitionedTable, Transform, keep_latest_by

DATE_KEYS = ("year", "month", "day")
SCHEMA = (
    "series STRING, year INT, month INT, day INT, hour INT, minute INT, ts TIMESTAMP, "
    "value BIGINT, seq BIGINT"
)
_DATED_KEY_SCHEMA = "series STRING, ts TIMESTAMP, year INT, month INT, day INT"
_SORT_KEYS = (*DATE_KEYS, "series", "ts")


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Add calendar columns derived from ``ts``."""
    return df.withColumns(calendar_keys("ts"))


def lay_out(readings: DataFrame) -> DataFrame:
    """Add calendar columns, then range-partition and sort the rows for writing to the archive.

    Each file holds one date and a narrow, sorted range of series, which enables data skipping
    when reading one series. Range partitioning also splits hot series to avoid write skew.
    """
    return sort_for_write(
        with_calendar_columns(readings).repartitionByRange(*_SORT_KEYS)
    )


def sort_for_write(readings: DataFrame) -> DataFrame:
    """Sort readings within each partition by the date columns, series and timestamp."""
    return readings.sortWithinPartitions(*_SORT_KEYS)


def _merge_upserts(readings: DataFrame) -> DataFrame:
    """Keep the latest row per key. Range partitioning preserves sorted runs for compression."""
    deduplicate = keep_latest_by([*DATE_KEYS, "hour", "minute", "series", "ts"], "seq")
    return deduplicate(in_ranges(readings, estimate_task_count(readings), *_SORT_KEYS))


class Archive:
    """Date-partitioned readings, keeping the highest ``seq`` for each series and timestamp.

    Attributes:
        table: The readings table.
        summarized: The key and ``seq`` of each reading that retention has rolled up into a summary.
        set_aside: Late values for already summarized keys, which can't be merged into a summary.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            spark, path, SCHEMA, DATE_KEYS, _merge_upserts, lay_out
        )
        self.summarized, self.set_aside = (
            PartitionedTable(
                spark, f"{self.table.path}/{name}", schema, DATE_KEYS, merge, lay_out
            )
            for name, schema, merge in (
                ("summarized", f"{_DATED_KEY_SCHEMA}, seq BIGINT", None),
                ("set_aside", f"{_DATED_KEY_SCHEMA}, value BIGINT", DataFrame.distinct),
            )
        )

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "Archive":
        """Open an archive, raising if it is missing so that a mistyped path isn't read as empty."""
        files.require_exists(spark, path, "archive")
        return cls(spark, path)

    def upsert(self, writes: DataFrame) -> None:
        """Upsert ``seq, series, ts, value`` rows. This operation is idempotent."""
        with in_small_scans(writes) as (write_log, num_tasks):
            partitioned_writes = repartition_by_key_range(
                write_log, num_tasks, date=utc_date("ts")
            )
            readings = latest_writes(partitioned_writes, keeping=["date"])
            self.table.append(
                sort_for_write(with_calendar_columns(readings)), arranged=True
            )

    def read(self) -> DataFrame:
        """Return one row per series and timestamp. Filters on key columns are pushed down."""
        return self.table.read()

    def read_dates_of(self, df: DataFrame) -> DataFrame:
        """List and read only the partitions for the UTC dates in the ``ts`` column of ``df``."""
        return self.table.read_matching(with_calendar_columns(df))

    def read_between(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Return the readings in ``[start, end)``, listing only the matching date partitions."""
        start_keys = _date_keys(start or date.min)
        end_keys = _date_keys(end or date.max)
        readings = self.table.read(only=lambda keys: start_keys <= keys <= end_keys)
        readings = readings.where(col("ts") >= instant(start)) if start else readings
        return readings.where(col("ts") < instant(end)) if end else readings

    def read_range(self, series: str, start: datetime, end: datetime) -> DataFrame:
        """Read one series in ``[start, end)``. The layout is optimized for this access pattern."""
        return self.read_between(start, end).where(col("series") == series)

    def keys_through(self, last_date: date) -> DataFrame:
        """Return row keys through ``last_date``. Avoids a shuffle, so duplicates may remain."""
        return self.table.read_unmerged(
            lambda keys: keys <= _date_keys(last_date)
        ).select(*_SORT_KEYS)

    def compact(self) -> None:
        """Compact partitions written by multiple upserts so that later reads need no shuffle."""
        self.table.compact()

    def rewrite_through(self, last_date: date, transform: Transform) -> None:
        """Rewrite all partitions up to and including ``last_date`` by applying ``transform``."""
        self.table.rewrite(lambda keys: keys <= _date_keys(last_date), transform)


def _date_keys(dt: date | datetime) -> tuple[int, ...]:
    return as_utc(dt).timetuple()[:3]
