"""Shared query inputs and their equivalent SQL definitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugeline.alerting.rules import (
    BUILT_IN_RULES,
    RuleBook,
    accepted_rules,
    validate_rules,
    filter_windowed_rules,
)
from gaugeline.alerting.windows import judge
from gaugeline.operators.messages import decode
from gaugeline.operators.readings import latest_writes
from gaugeline.operators.series_files import with_series_name
from gaugeline.operators.slots import arrival_span, slot_summaries
from gaugeline.operators.spread import repartition_if_underutilized
from gaugeline.session import get_shuffle_partitions
from gaugeline.sources.archive import Archive
from gaugeline.sources.datasets import read_table
from gaugeline.sources.scratch import new_workspace
from gaugeline.streaming.job import StreamJob

REPORTING_DAYS = (date(2024, 12, 25), date(2025, 1, 7))

FAMILY_SQL = "regexp_replace(series, '_[0-9]+$', '')"
SUMMARY_AGGREGATES_SQL = (
    "max(value) AS max_value, min(value) AS min_value, sum(value)::BIGINT AS sum_value, "
    "count(value) AS n"
)


def archived_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive's write log, keeping the latest value per series and timestamp."""
    return latest_writes(read_table(spark, data_dir, "archive_readings")).drop("seq")


READINGS_SQL = """
    writes AS (SELECT seq, series, make_timestamp(epoch_us(ts)) AS ts, value FROM archive_readings),
    readings AS (
        SELECT series, ts, value FROM writes WHERE value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY series, ts ORDER BY seq DESC) = 1)
"""


def build_archive(spark: SparkSession, data_dir: str, workspace: str) -> Archive:
    """Load the write log into a job-local archive that is safe to modify."""
    archive = Archive(spark, f"{workspace}/archive")
    archive.upsert(read_table(spark, data_dir, "archive_readings"))
    return archive


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the messages from all topics."""
    return decode(
        repartition_if_underutilized(
            read_table(spark, data_dir, "topic_messages"), "msg_id"
        )
    )


DECODED_SQL = r"""
    objects AS (
        SELECT msg_id, topic, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload,
            CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
                                       '(?i)nan|inf|,\s*[}\]]')
                THEN payload END AS body
        FROM topic_messages),
    numbers AS (
        SELECT *, try_cast(trim(body ->> '$.timestamp') AS DECIMAL(38, 12)) AS seconds,
            try_cast(trunc(try_cast(trim(body ->> '$.value') AS DECIMAL(38, 12))) AS BIGINT)
                AS value
        FROM objects),
    checked AS (
        SELECT *, body ->> '$.series' AS series,
            CASE WHEN body IS NULL THEN 'json'
                 WHEN json_type(body, '$.series') IS DISTINCT FROM 'VARCHAR' THEN 'series'
                 WHEN seconds IS NULL OR seconds < 0 OR seconds >= 253402300800 THEN 'timestamp'
                 WHEN value IS NULL THEN 'value' END AS failed_at
        FROM numbers),
    decoded AS (
        SELECT *, CASE WHEN failed_at IS NULL
            THEN make_timestamp(round(seconds * 1000000)::BIGINT) END AS ts
        FROM checked)
"""


def series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the uploaded series files and add the series name to each."""
    return with_series_name(
        repartition_if_underutilized(
            read_table(spark, data_dir, "series_file_lines"), "line_no"
        )
    )


LINES_SQL = r"""
    fields AS (
        SELECT file_path, line_no, regexp_extract(file_path, '([^/]*)\.data$', 1) AS series,
            regexp_extract(line, '^[\s\v]*([+-]?\d+(?:\.\d+)?)(?:[\s\v]+| *, *)'
                || '([+-]?\d+(?:\.\d+)?)[\s\v]*$', ['time', 'value']) AS field
        FROM series_file_lines WHERE ends_with(file_path, '.data')),
    typed AS (
        SELECT *, try_cast(field.time AS DECIMAL(38, 12)) AS seconds,
            try_cast(split_part(field.value, '.', 1) AS BIGINT) AS value
        FROM fields),
    lines AS (
        SELECT *, (seconds >= 0 AND seconds < 253402300800 AND value IS NOT NULL) IS TRUE AS ok,
            CASE WHEN ok THEN make_timestamp(round(seconds * 1000000)::BIGINT) END AS ts
        FROM typed)
"""


class MonitoredFeed:
    """The live feed, aggregated into arrival-time slots, and its alert rules.

    Sums use a wide type to avoid overflow. If ``returns_sums`` is set, they must fit in 64 bits.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        book: RuleBook = BUILT_IN_RULES,
        returns_sums: bool = False,
    ):
        self.book = book
        self.feed = read_table(spark, data_dir, "live_readings")
        self.configured = read_table(spark, data_dir, "window_rules")
        self.summaries = slot_summaries(self.feed, wide=not returns_sums)
        self.span = arrival_span(self.feed)

    def windows(self) -> DataFrame:
        """Return the rules that define a valid window, regardless of rule name."""
        return filter_windowed_rules(self.configured).select(
            "rule_id", "series", "window_size"
        )

    def rules(self) -> DataFrame:
        """Return the rules that pass validation."""
        return accepted_rules(validate_rules(self.configured, self.book))

    def results(self, rule_filter: str = "true") -> DataFrame:
        """Evaluate the rules matching the SQL predicate ``rule_filter`` at every slot."""
        return judge(
            self.summaries, self.rules().where(rule_filter), self.span, self.book
        )


SLOTS_SQL = """
    feed AS (
        SELECT seq, series, make_timestamp(epoch_us(ts)) AS ts, value,
            make_timestamp(epoch_us(arrived_at)) AS arrived_at,
            epoch_us(arrived_at) // 30000000 AS slot
        FROM live_readings),
    slots AS (SELECT unnest(generate_series(min(slot), max(slot))) AS slot FROM feed),
    arrived AS (SELECT * FROM feed WHERE series IS NOT NULL AND value IS NOT NULL),
    dated AS (
        SELECT * REPLACE (floor(epoch_us(ts) / 30000000)::BIGINT AS slot) FROM arrived
        WHERE ts IS NOT NULL),
    timely AS (
        SELECT * FROM dated
        WHERE ts BETWEEN arrived_at - INTERVAL 120 SECONDS AND arrived_at + INTERVAL 60 SECONDS)
"""
RULES_SQL = """
    watching AS (SELECT * FROM window_rules WHERE series IS NOT NULL AND window_size >= 1),
    rules AS (
        SELECT * REPLACE (coalesce(threshold, if(rule = 'range', 7, 3)) AS threshold)
        FROM watching WHERE rule IS NULL OR rule IN ('range', 'low_avg'))
"""


def rule_evaluation_sql(readings: str, rules: str = "rules") -> str:
    """Build SQL that evaluates ``rules`` at all ``slots`` directly from slotted ``readings``."""
    return f"""
        SELECT *, sum_value / n AS avg_value,
            CASE WHEN n = 0 THEN 'no_data'
                 WHEN rule = 'range' AND max_value::HUGEINT - min_value > threshold THEN 'alert'
                 WHEN rule = 'low_avg' AND sum_value / n < threshold THEN 'alert'
                 ELSE 'ok' END AS status
        FROM (
            SELECT rule_id, r.series, s.slot, window_size, rule, threshold, {SUMMARY_AGGREGATES_SQL}
            FROM {rules} r JOIN slots s ON true LEFT JOIN {readings} v
                ON v.series = r.series AND v.slot <= s.slot AND v.slot > s.slot - window_size
            GROUP BY ALL)
    """


RESULTS_SQL = f"{SLOTS_SQL}, {RULES_SQL}, results AS ({rule_evaluation_sql('arrived')})"


def create_bounded_job(spark: SparkSession, label: str) -> StreamJob:
    """Create a streaming job for bounded input in a new workspace.

    A stored table's files have no guaranteed order, so the ingestion stage reads them all and
    splits the rows by arrival time.
    """
    return StreamJob(spark, new_workspace(spark, label))


def files_per_batch(spark: SparkSession) -> int:
    """Return the maximum files per micro-batch for jobs that don't depend on file order."""
    return 4 * get_shuffle_partitions(spark)
