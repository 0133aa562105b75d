"""Queries on text files: uploaded series files and the rule file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import json_tuple

from gaugeline.alerting.rules import parse_rule_lines
from gaugeline.jobs.maintenance import backfill
from gaugeline.jobs.publishing import parse_and_quarantine, replay_files
from gaugeline.operators.series_files import parse_lines, reconcile
from gaugeline.plans.inputs import (
    LINES_SQL,
    READINGS_SQL,
    archived_readings,
    series_lines,
    build_archive,
)
from gaugeline.sources.datasets import read_table
from gaugeline.sources.scratch import new_workspace
from gaugeline.sources.topics import FolderTopic


def load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rule file, reporting a rejection reason for each invalid line."""
    return parse_rule_lines(read_table(spark, data_dir, "rule_lines"))


LOAD_RULES_SQL = r"""
    WITH fields AS (
        SELECT line_no, string_split(regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g'), ',') AS f
        FROM rule_lines WHERE regexp_matches(line, '[^\s\v]')),
    typed AS (
        SELECT *,
            if(regexp_full_match(f[2], ' *[+-]?\d+ *'), try_cast(f[2] AS INT), NULL) AS size,
            CASE WHEN f[3] IN ('range', 'seriesA_alert') THEN 'range'
                 WHEN f[3] IN ('low_avg', 'seriesB_alert') THEN 'low_avg' END AS kind,
            CASE WHEN len(f) NOT BETWEEN 2 AND 4 THEN 'expected two to four fields'
                 WHEN list_contains(f, '') THEN 'a field is empty'
                 WHEN coalesce(size, 0) < 1 THEN 'window size is not a positive integer'
                 WHEN len(f) > 2 AND kind IS NULL THEN 'rule name is not registered'
                 WHEN NOT regexp_full_match(f[4], ' *[+-]?\d+(\.\d+)? *')
                    THEN 'threshold is not a decimal number' END AS reason
        FROM fields)
    SELECT line_no AS rule_id, reason IS NULL AS accepted, if(accepted, f[1], NULL) AS series,
        if(accepted, size, NULL) AS window_size, if(accepted, kind, NULL) AS rule,
        if(accepted, coalesce(try_cast(f[4] AS DOUBLE),
                              CASE kind WHEN 'range' THEN 7 WHEN 'low_avg' THEN 3 END), NULL)
            AS threshold,
        reason
    FROM typed
"""


def scan_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded series files into typed readings, quarantining invalid lines."""
    quarantine_path = f"{new_workspace(spark, 'scan')}/quarantine"
    readings = parse_and_quarantine(series_lines(spark, data_dir), quarantine_path)
    return readings.select("file_path", "line_no", "series", "ts", "value")


SCAN_SERIES_FILES_SQL = f"""
    WITH {LINES_SQL} SELECT file_path, line_no, series, ts, value FROM lines WHERE ok
"""


def replay_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the uploaded series files to a topic; return each payload and its string fields."""
    workspace = new_workspace(spark, "replay")
    topic = FolderTopic(spark, f"{workspace}/topic", "replay")
    replay_files(series_lines(spark, data_dir), topic, f"{workspace}/quarantine")
    fields = json_tuple("payload", "series", "timestamp", "value")
    return topic.read().select(
        fields.alias("series", "timestamp_text", "value_text"), "payload"
    )


REPLAY_SERIES_FILES_SQL = f"""
    WITH {LINES_SQL}
    SELECT series, field.time AS timestamp_text, field.value AS value_text,
        json_object('series', series, 'timestamp', field.time, 'value', field.value)::VARCHAR
            AS payload
    FROM lines WHERE ok
"""


def backfill_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded series files into the archive; return it with each reading's outcome."""
    workspace = new_workspace(spark, "backfill")
    archive = build_archive(spark, data_dir, workspace)
    outcomes = backfill(
        archive, series_lines(spark, data_dir), f"{workspace}/quarantine"
    )
    merged = archive.read().join(outcomes.drop("value"), ["series", "ts"], "left")
    return merged.selectExpr(
        "series", "ts", "value", "coalesce(outcome, 'kept') AS outcome"
    )


BACKFILL_ARCHIVE_SQL = f"""
    WITH {LINES_SQL}, {READINGS_SQL},
    uploaded AS (
        SELECT series, ts, value FROM lines WHERE ok
        QUALIFY 1 = row_number()
            OVER (PARTITION BY series, ts ORDER BY file_path DESC, line_no DESC))
    SELECT series, ts, coalesce(u.value, r.value) AS value,
        CASE WHEN r.value IS NULL THEN 'inserted' WHEN u.value IS NULL THEN 'kept'
             WHEN u.value = r.value THEN 'confirmed' ELSE 'updated' END AS outcome
    FROM uploaded u FULL JOIN readings r USING (series, ts)
"""


def reconcile_files_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the readings in each uploaded series file against the archive."""
    return reconcile(
        parse_lines(series_lines(spark, data_dir)), archived_readings(spark, data_dir)
    )


RECONCILE_FILES_WITH_ARCHIVE_SQL = f"""
    WITH {LINES_SQL}, {READINGS_SQL}
    SELECT file_path, count(*) AS line_count, count(*) FILTER (NOT ok) AS refused,
        count(*) FILTER (l.value = r.value) AS matching,
        count(*) FILTER (l.value != r.value) AS differing,
        count(*) FILTER (ok AND r.value IS NULL) AS missing
    FROM lines l LEFT JOIN readings r USING (series, ts) GROUP BY ALL
"""
