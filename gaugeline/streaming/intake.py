"""Input staging for a windowed job, ensuring that watermarks never drop a row.

Spark discards rows behind a watermark without reporting which, so the source does not feed the
windowed queries directly. Each source micro-batch is checked against the latest prior arrival time
and staged in slices partitioned by arrival time. The queries then read one slice per micro-batch,
which also bounds their state regardless of the source's batch size or file order.
"""

import logging
import time
from collections.abc import Callable, Iterator
from datetime import datetime
from threading import RLock
from typing import NamedTuple

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, timestamp_micros, unix_micros, when
from pyspark.sql.types import StructType

from gaugeline.functions.numbers import MAX_EPOCH_SECONDS_EXCLUSIVE
from gaugeline.functions.time import DAY, MICROS
from gaugeline.sources import files

log = logging.getLogger(__name__)

CLOSING_TICK = MAX_EPOCH_SECONDS_EXCLUSIVE + 366 * DAY

_MIN_TIME_SENTINEL = -(2**62)


class _StagedBatch(NamedTuple):
    """A staged micro-batch's ID and the latest arrival time seen so far, in epoch microseconds."""

    number: int
    reached: int

    @property
    def name(self) -> str:
        return f"batch_{self.number:010d}_{self.reached}"


class Intake:
    """Manages the staged rows and the clock of one job.

    A *tick* marks the input as complete up to a given epoch second. Each step commits with a single
    rename, so a job interrupted at any point neither loses nor duplicates a slice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        disorder_seconds: int,
        slice_rows: int,
        patience_seconds: int,
    ):
        self._spark = spark
        self._staged, self._released, self._clock, self._live_marker = (
            f"{folder}/{name}" for name in ("staged", "released", "clock", "live")
        )
        self._disorder = disorder_seconds * MICROS
        self._slice_rows = slice_rows
        self._patience_seconds = patience_seconds
        self._staging = RLock()
        self._last_input_time = time.time()
        self._own: list[str] = []
        for path in (self._released, self._clock):
            files.make_folder(spark, path)

    def rows(self, schema: StructType) -> DataFrame:
        """Return the stream of released slices."""
        slice_glob = f"{files.escape_glob(self._released)}/*"
        return self._spark.readStream.schema(schema).parquet(slice_glob)

    def ticks(self) -> DataFrame:
        """Return the stream of ticks, as epoch seconds in the string column ``value``."""
        return self._spark.readStream.text(files.escape_glob(self._clock))

    def stage(
        self, batch_df: DataFrame, batch_id: int, refuse: Callable[[DataFrame], None]
    ) -> None:
        """Stage a source micro-batch, passing rows that are too late to ``refuse``.

        An in-order row that is late only because of a tick gets that tick as its arrival time.
        """
        with self._staging:
            last = self._last_staged()
            tick = self._last_tick() * MICROS
            if batch_id < last.number:
                raise ValueError(f"batch {batch_id} comes after {self._path_of(last)}")
            if batch_id == last.number:
                return
            arrival = unix_micros("arrived_at")
            late_cutoff = (
                tick if tick == CLOSING_TICK * MICROS else last.reached - self._disorder
            )
            in_order = (arrival > late_cutoff).eqNullSafe(True)
            n_rows, n_late, max_arrival = batch_df.agg(
                count_if(in_order), count_if(~in_order), F.max(when(in_order, arrival))
            ).first()
            if n_late:
                log.warning(
                    "%d rows came after their windows had closed; see too_late", n_late
                )
                refuse(batch_df.where(~in_order))
            if n_rows:
                adjusted_arrival = when(
                    arrival > tick - self._disorder, arrival
                ).otherwise(tick)
                df = batch_df.where(in_order)
                df = df.withColumn("arrived_at", timestamp_micros(adjusted_arrival))
                self._write(
                    df, n_rows, _StagedBatch(batch_id, max(max_arrival, last.reached))
                )
                self._last_input_time = time.time()
                if (
                    self._last_input_time - max_arrival / MICROS
                    <= self._patience_seconds
                ):
                    files.make_folder(self._spark, self._live_marker)

    def pending(self) -> list[str]:
        """Return the staged slices that have not been released, in arrival order."""
        pending_slices = []
        for staged in self._staged_batches():
            if not (
                slices := list(
                    files.find(self._spark, self._path_of(staged), "slice=*")
                )
            ):
                break
            pending_slices += [f"{staged.name}/{name}" for name in slices]
        return pending_slices[::-1]

    def release(self, slice_path: str) -> None:
        """Make a pending slice visible to the windowed queries."""
        target = f"{self._released}/{slice_path.replace('/slice=', '_')}"
        files.rename(self._spark, f"{self._staged}/{slice_path}", target)
        if f"{self._staged}/{slice_path.partition('/')[0]}" in self._own:
            self._own.append(target)

    def tick(self, epoch_second: int) -> bool:
        """Mark the input complete up to ``epoch_second``, or return False if slices are pending."""
        with self._staging:
            if self.pending():
                return False
            if epoch_second > self._last_tick():
                prefix = f"{epoch_second:012d}_"
                self._own.append(
                    files.add_text_file(
                        self._spark, self._clock, str(epoch_second), prefix
                    )
                )
            return True

    def beat(self, idle_since: datetime) -> None:
        """Advance the clock on a heartbeat; ``idle_since`` is the source's last empty poll.

        A live feed, or one that has never sent data, follows the wall clock. A feed whose arrivals
        have always been older than ``patience_seconds`` is treated as a replay: its clock waits for
        that timeout, then advances from the latest arrival time.
        """
        with self._staging:
            now = idle_since.timestamp()
            max_arrival = self._last_staged().reached
            if max_arrival == _MIN_TIME_SENTINEL:
                files.make_folder(self._spark, self._live_marker)
            if files.exists(self._spark, self._live_marker):
                self.tick(int(now))
            elif (overdue := now - self._last_input_time - self._patience_seconds) > 0:
                self.tick(int(max_arrival / MICROS + overdue))

    def forget_processed(self) -> None:
        """Delete this run's slices and ticks. Call only after the queries have processed them."""
        with self._staging:
            latest_tick = next(files.find(self._spark, self._clock, "[0-9]*"), None)
            retained = {
                f"{self._clock}/{latest_tick}",
                self._path_of(self._last_staged()),
            }
            retained |= {
                f"{self._staged}/{name.partition('/')[0]}" for name in self.pending()
            }
            for path in set(self._own) - retained:
                files.remove_temp_folder(self._spark, path)
                self._own.remove(path)

    def _write(self, df: DataFrame, n_rows: int, staged: _StagedBatch) -> None:
        temp_path = f"{self._staged}/writing-{files.unique_token()}"
        if (n_slices := -(-n_rows // self._slice_rows)) == 1:
            df.write.parquet(f"{temp_path}/slice=0")
        else:
            micros_df = df.withColumn(
                "_micros", unix_micros("arrived_at").cast("double")
            )
            discretizer = QuantileDiscretizer(
                numBuckets=n_slices, inputCol="_micros", outputCol="slice"
            )
            sliced = (
                discretizer.setRelativeError(0.1 / n_slices)
                .fit(micros_df)
                .transform(micros_df)
            )
            sliced = sliced.withColumn(
                "slice", expr("format_string('%010d', int(slice))")
            )
            sliced.drop("_micros").write.partitionBy("slice").parquet(temp_path)
        files.rename(self._spark, temp_path, self._path_of(staged))
        self._own.append(self._path_of(staged))

    def _path_of(self, staged: _StagedBatch) -> str:
        return f"{self._staged}/{staged.name}"

    def _staged_batches(self) -> Iterator[_StagedBatch]:
        names = files.find(self._spark, self._staged, "batch_*")
        return (_StagedBatch(*map(int, name.split("_")[1:])) for name in names)

    def _last_staged(self) -> _StagedBatch:
        return next(self._staged_batches(), _StagedBatch(-1, _MIN_TIME_SENTINEL))

    def _last_tick(self) -> int:
        name = next(files.find(self._spark, self._clock, "[0-9]*"), None)
        return int(name.partition("_")[0]) if name else _MIN_TIME_SENTINEL // MICROS
