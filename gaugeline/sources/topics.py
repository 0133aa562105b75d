"""Message topics backed by Kafka or by a folder of Parquet files that emulates it.

Both yield ``msg_id, topic, arrived_at, msg_key, payload``, where later messages have higher IDs.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    encode,
    expr,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import LongType

from gaugeline import schemas
from gaugeline.operators.readings import latest_writes
from gaugeline.operators.spread import repartition_if_underutilized
from gaugeline.sources import files
from gaugeline.sources.datasets import stream_parquet
from gaugeline.sources.tables import Table

# Producer settings: wait for every replica, and send batches of 64 KiB or every 10 ms.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.batch.size": "65536",
    "kafka.linger.ms": "10",
}

_BATCH_BITS = 21


class Topic(Protocol):
    """A named log of messages."""

    spark: SparkSession

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Send each ``payload`` as an unkeyed UTF-8 message and block until all are delivered.

        If the transport can detect duplicates, a given ``delivery_id`` is sent at most once.
        """

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def subscribe(self, job_home: str, earliest: bool = True) -> DataFrame:
        """Stream messages for the job at ``job_home``, from the earliest or latest offset."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by the rows of a Parquet file or folder whose ``topic`` equals ``name``."""

    spark: SparkSession
    path: str
    name: str
    files_per_batch: int | None = None

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Write the messages to a hidden staging folder, then publish them atomically by rename."""
        target = f"{self.path}/delivery-{delivery_id or files.unique_token()}"
        if files.exists(self.spark, target):
            return
        staging_path = f"{self.path}/_sending-{files.unique_token()}"
        messages.select(
            (monotonically_increasing_id() + self._next_id()).alias("msg_id"),
            lit(self.name).alias("topic"),
            current_timestamp().alias("arrived_at"),
            lit(None).cast("string").alias("msg_key"),
            "payload",
        ).write.parquet(staging_path)
        files.rename(self.spark, staging_path, target)

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        reader = self.spark.read.schema(schemas.MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(files.escape_glob(self.path)).where(
            col("topic") == self.name
        )

    def subscribe(self, job_home: str, earliest: bool = True) -> DataFrame:
        """Stream the messages. As with Kafka, a job's first run fixes its starting offset."""
        stream = stream_parquet(
            self.spark, self.path, schemas.MESSAGE_SCHEMA, self.files_per_batch
        )
        messages = stream.where(col("topic") == self.name)
        offset_table = Table(self.spark, f"{job_home}/first_message", "id BIGINT")
        if not earliest:
            next_id = self._next_id()
            offset_table.replace(self.spark.range(next_id, next_id + 1), number=0)
        if offset_table.last_write():
            messages = messages.where(col("msg_id") >= offset_table.read().first().id)
        return repartition_if_underutilized(messages, "msg_id", scan=self.read())

    def _next_id(self) -> int:
        if not files.exists(self.spark, self.path):
            return 0
        return self.read().selectExpr("coalesce(max(msg_id) + 1, 0)").first()[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int | None = None

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Send the messages with at-least-once semantics; Kafka can't detect a repeat delivery."""
        records = messages.select(encode("payload", "UTF-8").alias("value"))
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        records.write.format("kafka").options(
            **options, **KAFKA_PRODUCER_OPTIONS
        ).save()

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        reader = self.spark.read.format("kafka").options(
            **self._consumer_options(earliest=True)
        )
        return from_kafka_records(reader.load())

    def subscribe(self, job_home: str, earliest: bool = True) -> DataFrame:
        """Stream the messages. Offsets are tracked in the job's checkpoint."""
        reader = self.spark.readStream.format("kafka").options(
            **self._consumer_options(earliest)
        )
        if self.messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.messages_per_batch)
        return from_kafka_records(reader.load())

    def _consumer_options(self, earliest: bool) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest" if earliest else "latest",
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Offsets are only ordered within a partition, so ``msg_id`` starts with the record's timestamp in
    milliseconds. The full partition and offset follow, which requires a 38-digit decimal. Set
    ``message.timestamp.type=LogAppendTime`` on the topic so that the timestamp is the arrival time.
    """
    msg_id_expr = (
        "format_string('%d%06d%019d', unix_millis(timestamp), `partition`, `offset`)"
    )
    return records.selectExpr(
        f"cast({msg_id_expr} AS DECIMAL(38)) AS msg_id",
        "topic",
        "timestamp AS arrived_at",
        "cast(key AS STRING) AS msg_key",
        "cast(value AS STRING) AS payload",
    )


def with_write_seq(readings: DataFrame, batch_number: int) -> DataFrame:
    """Replace ``msg_id`` in a micro-batch of readings with an order-preserving 64-bit ``seq``.

    Kafka message IDs are wider than 64 bits. The full ID is used to deduplicate within the
    micro-batch. Across batches, the remaining rows only need the millisecond timestamp, with the
    batch number as a tiebreaker in case a batch boundary falls within a millisecond.
    """
    writes = readings.withColumnRenamed("msg_id", "seq")
    if isinstance(writes.schema["seq"].dataType, LongType):
        return writes
    seq_expr = f"shiftleft(seq div {10**25}BD, {_BATCH_BITS}) + {batch_number % 2**_BATCH_BITS}"
    return latest_writes(writes).withColumn("seq", expr(seq_expr))
