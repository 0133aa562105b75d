"""Queries on topic messages."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.publishing import republish
from gaugeline.operators import messages
from gaugeline.operators.readings import COMPLETE
from gaugeline.plans.inputs import (
    DECODED_SQL,
    READINGS_SQL,
    SLOTS_SQL,
    decoded_messages,
    build_archive,
)
from gaugeline.sources.datasets import read_table
from gaugeline.sources.scratch import new_workspace, materialize_parquet
from gaugeline.sources.tables import store
from gaugeline.sources.topics import FolderTopic


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages in either dialect into typed readings, quarantining invalid messages."""
    decoded = materialize_parquet(
        messages.drop_valid_payloads(decoded_messages(spark, data_dir))
    )
    store(
        messages.get_rejected_messages(decoded),
        f"{new_workspace(spark, 'decode')}/quarantine",
    )
    readings = messages.accepted(decoded)
    return readings.select("msg_id", "topic", "arrived_at", "series", "ts", "value")


DECODE_MESSAGES_SQL = f"""
    WITH {DECODED_SQL}
    SELECT msg_id, topic, arrived_at, series, ts, value FROM decoded WHERE failed_at IS NULL
"""


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that can't be decoded, recording which validation step failed."""
    rejected = messages.get_rejected_messages(decoded_messages(spark, data_dir))
    return store(rejected, f"{new_workspace(spark, 'rejects')}/quarantine")


REJECTED_MESSAGES_SQL = f"""
    WITH {DECODED_SQL}
    SELECT msg_id, topic, payload, failed_at, count(*) AS deliveries
    FROM decoded WHERE failed_at IS NOT NULL GROUP BY ALL
"""


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, redeliveries, rejections and dialect counts per topic and minute."""
    return messages.topic_health(decoded_messages(spark, data_dir))


TOPIC_HEALTH_SQL = f"""
    WITH {DECODED_SQL},
    once AS (
        SELECT msg_id, topic, date_trunc('minute', arrived_at) AS minute_start, payload, failed_at,
            CASE WHEN failed_at IS NULL THEN (json_type(body, '$.timestamp') = 'VARCHAR')::INT
                + (json_type(body, '$.value') = 'VARCHAR')::INT END AS quoted,
            count(*) AS copies
        FROM decoded GROUP BY ALL)
    SELECT topic, minute_start, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
        coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, count(failed_at) AS rejected,
        count(*) FILTER (quoted = 2) AS string_dialect,
        count(*) FILTER (quoted = 0) AS numeric_dialect,
        count(*) FILTER (quoted = 1) AS mixed_dialect
    FROM once GROUP BY ALL
"""


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each complete live reading as a message in both dialects."""
    readings = (
        read_table(spark, data_dir, "live_readings").where(COMPLETE).drop("arrived_at")
    )
    for dialect in messages.DIALECTS:
        encoded = messages.encode(readings, dialect)
        readings = encoded.withColumnRenamed("payload", f"{dialect}_payload")
    return readings


ENCODE_MESSAGES_SQL = f"""
    WITH {SLOTS_SQL},
    texts AS (
        SELECT *, to_json(series)::VARCHAR AS name,
            (epoch_us(ts)::DECIMAL(19, 0) * 0.000001)::VARCHAR AS seconds
        FROM dated)
    SELECT seq, series, ts, value,
        printf('{{"series":%s,"timestamp":%s,"value":%d}}', name, seconds, value)
            AS numeric_payload,
        printf('{{"series":%s,"timestamp":"%s","value":"%d"}}', name, seconds, value)
            AS string_payload
    FROM texts
"""


def republish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive in the numeric dialect; return the payloads and decoded readings."""
    workspace = new_workspace(spark, "republish")
    topic = FolderTopic(spark, f"{workspace}/topic", "history")
    republish(build_archive(spark, data_dir, workspace), topic)
    return messages.decode_numeric(topic.read())


REPUBLISH_ARCHIVE_SQL = f"""
    WITH {READINGS_SQL}
    SELECT *, printf('{{"series":%s,"timestamp":%s,"value":%d}}', to_json(series)::VARCHAR,
                     (epoch_us(ts)::DECIMAL(19, 0) * 0.000001)::VARCHAR, value) AS payload
    FROM readings
"""
