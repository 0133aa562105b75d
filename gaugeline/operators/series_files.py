"""Parse series files: ``<series>.data``, with epoch seconds and a value on each line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    left,
    length,
    max_by,
    regexp_extract,
    struct,
    substring_index,
)

from gaugeline.functions.numbers import (
    PLAIN_DECIMAL,
    parse_epoch_seconds,
    parse_integer,
)
from gaugeline.operators.spread import with_columns_once

SUFFIX = ".data"

_DATA_LINE_PATTERN = rf"^\s*({PLAIN_DECIMAL})(?:\s+| *, *)({PLAIN_DECIMAL})\s*\z"


def with_series_name(lines: DataFrame) -> DataFrame:
    """Filter to lines from series files and derive a ``series`` column from ``file_path``."""
    file_name = substring_index("file_path", "/", -1)
    series = left(file_name, length(file_name) - len(SUFFIX))
    return lines.where(col("file_path").endswith(SUFFIX)).withColumn("series", series)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's raw fields, the parsed ``ts`` and ``value``, and an ``is_reading`` flag."""
    raw_fields = with_columns_once(
        lines,
        timestamp_text=regexp_extract("line", _DATA_LINE_PATTERN, 1),
        value_text=regexp_extract("line", _DATA_LINE_PATTERN, 2),
    )
    typed = with_columns_once(
        raw_fields,
        ts=parse_epoch_seconds("timestamp_text"),
        value=parse_integer("value_text"),
    )
    return typed.withColumn("is_reading", expr("ts IS NOT NULL AND value IS NOT NULL"))


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their file path and line number."""
    return parsed.where("NOT is_reading").select("file_path", "line_no", "line")


def latest_uploaded_readings(parsed: DataFrame) -> DataFrame:
    """Deduplicate readings by series and timestamp, keeping the latest upload's last occurrence."""
    latest = max_by("value", struct("file_path", "line_no")).alias("value")
    return parsed.where("is_reading").groupBy("series", "ts").agg(latest)


def reconcile(parsed: DataFrame, archived: DataFrame) -> DataFrame:
    """Compare each file to the archive, counting refused, matching, differing and missing lines."""
    distinct_lines = parsed.groupBy(
        "file_path", "series", "ts", "value", "is_reading"
    ).count()
    stored = archived.select("series", "ts", col("value").alias("stored"))
    match_status = expr("""
        CASE WHEN NOT is_reading THEN 'refused' WHEN stored IS NULL THEN 'missing'
             WHEN stored = value THEN 'matching' ELSE 'differing' END
    """)
    status_counts = [
        expr(f"sum(if(verdict = '{status}', count, 0)) AS {status}")
        for status in ("refused", "matching", "differing", "missing")
    ]
    return (
        distinct_lines.join(stored, ["series", "ts"], "left")
        .withColumn("verdict", match_status)
        .groupBy("file_path")
        .agg(F.sum("count").alias("line_count"), *status_counts)
    )
