"""Run the queries of a streaming job together under one root directory."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import Enum
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gaugeline.functions.time import SLOT_SECONDS, period_of
from gaugeline.session import runs_locally, get_shuffle_partitions, using_settings
from gaugeline.sources import files
from gaugeline.sources.tables import Table, Transform
from gaugeline.streaming.intake import CLOSING_TICK, Intake

Reader = Callable[[], DataFrame]
BatchHandler = Callable[[DataFrame, int], None]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# State grows with the fleet, so use RocksDB to keep it off the JVM heap.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk, the default checkpoint file manager spawns several processes per rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class RunMode(Enum):
    """Controls when a run terminates."""

    STOPPED = "stopped"
    """Process input continuously until the job is stopped."""

    CAUGHT_UP = "caught-up"
    """Process the available input, leaving open windows for the next run."""

    END = "end"
    """Process the available input and close every window; no further input is expected."""


@dataclass(frozen=True)
class StreamOptions:
    """Timing, batching and compaction options for a streaming job.

    Attributes:
        slot_seconds: Slot length, and the trigger interval of a continuously running job.
        disorder_seconds: Tolerance for out-of-order arrivals, e.g. across source partitions.
            Windows stay open this much longer; rows beyond the tolerance go to ``too_late``.
        slice_rows: Rows per shuffle partition in a micro-batch of the windowed queries.
        heartbeat: When running continuously, advance the clock to close slots with no arrivals.
        replay_slots: A feed that lags the wall clock by more slots than this is treated as a
            replay, whose clock advances only after the feed has been idle for as many slots.
        upserts_per_compaction: Number of micro-batches between table compactions.
    """

    slot_seconds: int = SLOT_SECONDS
    disorder_seconds: int = 10
    slice_rows: int = 250_000
    heartbeat: bool = True
    replay_slots: int = 20
    upserts_per_compaction: int = 32

    def __post_init__(self):
        if self.slot_seconds < 1 or self.disorder_seconds < 1:
            raise ValueError("slot_seconds and disorder_seconds must be at least 1")


class StreamJob:
    """A set of streaming queries with their tables and checkpoints under ``home``.

    Recreate the job with the same ``home`` to resume it.
    """

    def __init__(
        self, spark: SparkSession, home: str, options: StreamOptions | None = None
    ):
        self.spark = spark
        self.home = home.rstrip("/")
        self.options = options or StreamOptions()
        self._intake: Intake | None = None
        self._source: DataStreamWriter | None = None
        self._stopping = Event()
        self._writers: list[DataStreamWriter] = []
        defaults = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
            "spark.sql.streaming.noDataProgressEventInterval": "1s",
            **({} if runs_locally(spark) else _CLUSTER_SETTINGS),
            **(_LOCAL_DISK_SETTINGS if files.is_local(spark, home) else {}),
        }
        self._settings = {
            key: spark.conf.get(key, value) for key, value in defaults.items()
        }

    def path(self, name: str) -> str:
        """Return the path of the job's table ``name``."""
        return f"{self.home}/{name}"

    def table(self, name: str, schema: StructType | str, **table_options) -> Table:
        """Return a table stored under the job's root directory."""
        return Table(self.spark, self.path(name), schema, **table_options)

    def require_settings(self, settings: Mapping[str, str]) -> None:
        """Apply these settings to the job's queries, leaving the session's settings unchanged."""
        self._settings.update(settings)

    def admit(
        self, feed: DataFrame, on_batch: BatchHandler | None = None, cache: bool = False
    ) -> DataFrame:
        """Register the job's only feed and return it in ``arrived_at`` order for its other queries.

        Rows that arrive after their windows have closed are written to the ``too_late`` table.
        ``on_batch`` is called with each source micro-batch, including late rows. Batches are read
        more than once, so set ``cache`` if recomputing them costs more than caching them.
        """
        if self._intake:
            raise ValueError("a job admits one feed")
        intake = Intake(
            self.spark,
            self.path("intake"),
            self.options.disorder_seconds,
            slice_rows=self.options.slice_rows * get_shuffle_partitions(self.spark),
            patience_seconds=self.options.replay_slots * self.options.slot_seconds,
        )
        late_table = self.table("too_late", feed.schema)

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            intake.stage(
                batch_df, batch_id, lambda df: self.store(late_table, df, batch_id)
            )
            if on_batch:
                on_batch(batch_df, batch_id)

        writer = feed.writeStream.foreachBatch(
            _with_batch_caching(stage_batch) if cache else stage_batch
        )
        self._intake, self._source = intake, self._checkpointed("intake", writer)
        return intake.rows(feed.schema)

    def with_clock(
        self,
        df: DataFrame,
        time_col: str,
        lag_seconds: int = 0,
        keep_ticks: bool = False,
    ) -> DataFrame:
        """Set a watermark on ``time_col``, which may be out of order by up to ``lag_seconds``.

        ``df`` must derive from :meth:`admit`. A watermark advances only when rows arrive, so the
        job's ticks are unioned in. With ``keep_ticks``, they remain as timestamp-only rows.
        """
        ticks = self._intake.ticks().selectExpr(
            f"timestamp_seconds(bigint(value)) AS {time_col}",
            f"{CLOSING_TICK if keep_ticks else 0}L AS _keep_before",
        )
        # The filter references the watermark column so Catalyst can't push it below the watermark.
        return (
            df.withColumn("_keep_before", lit(CLOSING_TICK))
            .unionByName(ticks, allowMissingColumns=True)
            .withWatermark(
                time_col, f"{lag_seconds + self.options.disorder_seconds} seconds"
            )
            .where(f"unix_seconds({time_col}) < _keep_before")
            .drop("_keep_before")
        )

    def tick(self, timestamp: datetime) -> bool:
        """Mark the input complete up to ``timestamp`` so that empty slots can close.

        Does nothing and returns False while staged rows are pending.
        """
        return self._intake.tick(period_of(timestamp, 1))

    def append(self, name: str, df: DataFrame) -> Reader:
        """Append a stream to the table ``name`` with exactly-once semantics."""
        self._add(
            name, df.writeStream.format("parquet").option("path", self.path(name))
        )
        schema = ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
        return lambda: self.spark.read.schema(schema).parquet(self.path(name))

    def append_finished(self, name: str, df: DataFrame, transform: Transform) -> Reader:
        """Like :meth:`append`, but apply ``transform`` to each micro-batch before writing it."""
        empty_df = self.spark.createDataFrame([], df.schema)
        table = self.table(name, transform(empty_df).schema)
        self.each_batch(
            name,
            df,
            lambda batch_df, batch_id: self.store(table, transform(batch_df), batch_id),
        )
        return table.read

    def store(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Append or upsert one micro-batch, compacting the table periodically."""
        table.append(df, batch_id)
        table.tidy(self.options.upserts_per_compaction)

    def each_batch(
        self, name: str, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Call ``handler(batch_df, batch_id)`` per non-empty micro-batch, again after a failure."""
        self._add(
            name,
            df.writeStream.outputMode(mode).foreachBatch(_with_batch_caching(handler)),
        )

    def run(self, until: RunMode = RunMode.STOPPED) -> None:
        """Run all queries concurrently. If one fails, stop the others and raise its error."""
        self._pin_slot_length()
        continuous = until is RunMode.STOPPED
        interval = f"{self.options.slot_seconds} seconds"
        trigger = {"processingTime": interval} if continuous else {"availableNow": True}
        settings = {
            "spark.sql.streaming.pollingDelay": "500ms" if continuous else "20ms"
        }
        queries: list[StreamingQuery] = []

        def start_queries(*writers: DataStreamWriter) -> list[StreamingQuery]:
            with using_settings(self.spark, {**settings, **self._settings}):
                for writer in writers:
                    queries.append(writer.start())
            return queries[len(queries) - len(writers) :]

        try:
            source_writers = [self._source] if self._intake else self._writers
            source_queries = start_queries(
                *(writer.trigger(**trigger) for writer in source_writers)
            )
            if continuous:
                self._follow(
                    source_queries,
                    start_queries(*self._writers) if self._intake else [],
                )
            else:
                for query in source_queries:
                    query.awaitTermination()
                if self._intake:
                    self._drain(
                        lambda: start_queries(*self._writers),
                        close=until is RunMode.END,
                    )
        finally:
            for query in queries:
                query.stop()

    def stop(self) -> None:
        """Signal a job running continuously in another thread to stop."""
        self._stopping.set()

    def _pin_slot_length(self) -> None:
        """Record the slot length and reject later changes, since slot numbers depend on it."""
        marker = f"slot_seconds={self.options.slot_seconds}"
        for pinned in files.find(
            self.spark, self.path("checkpoints"), "slot_seconds=*"
        ):
            if pinned != marker:
                raise ValueError(f"the job at {self.home} was started with {pinned}")
        files.make_folder(self.spark, self.path(f"checkpoints/{marker}"))

    def _checkpointed(self, name: str, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.option("checkpointLocation", self.path(f"checkpoints/{name}"))

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        self._writers.append(self._checkpointed(name, writer))

    def _drain(
        self, start_queries: Callable[[], list[StreamingQuery]], close: bool
    ) -> None:
        """Process each pending slice as a micro-batch, then emit the closing tick if ``close``."""
        steps = [partial(self._intake.release, name) for name in self._intake.pending()]
        if close:
            steps.append(partial(self._intake.tick, CLOSING_TICK))
            # Queries not yet started can read a single slice and the closing tick in one batch.
            while 0 < len(steps) <= 2:
                steps.pop(0)()
        window_queries = start_queries()
        for step in steps or [lambda: None]:
            step()
            for query in window_queries:
                query.processAllAvailable()
        # processAllAvailable() also returns without an error if the query was stopped externally.
        if all(query.isActive for query in window_queries):
            self._intake.forget_processed()

    def _follow(
        self, source_queries: list[StreamingQuery], window_queries: list[StreamingQuery]
    ) -> None:
        """Release slices and send heartbeats until the job is stopped or any query terminates."""
        queries = [*source_queries, *window_queries]
        while all(query.isActive for query in queries) and not self._stopping.wait(1):
            if self._intake:
                if self.options.heartbeat and (
                    idle_since := _idle_since(source_queries[0])
                ):
                    self._intake.beat(idle_since)
                self._drain(lambda: window_queries, close=False)
        for query in queries:
            if error := query.exception():
                raise error


def _with_batch_caching(handler: BatchHandler) -> BatchHandler:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # This coalesce merges no partitions, but drops a sort order Spark 4.1 can fail to cache.
        batch_df = batch_df.coalesce(2**31 - 1).persist()
        try:
            # Counting also runs every stateful task, which commits the stream's state.
            if batch_df.count():
                # Stateful streams disable AQE, but the handler's joins need it to handle skew.
                with using_settings(
                    batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return process_batch


def _idle_since(query: StreamingQuery) -> datetime | None:
    """Return the time of the query's last trigger if it found no input, otherwise None."""
    progress = query.lastProgress
    if progress is None or progress.sources[0].numInputRows:
        return None
    return datetime.fromisoformat(progress.timestamp).astimezone(UTC)
