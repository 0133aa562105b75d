"""Queries that generate synthetic readings from the series specs table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.jobs.publishing import generate_files, publish_samples
from gaugeline.operators.generation import validate_specs, sample_grid, generate_samples
from gaugeline.plans.inputs import files_per_batch, create_bounded_job
from gaugeline.sources.datasets import read_table
from gaugeline.sources.scratch import new_workspace
from gaugeline.sources.topics import FolderTopic
from gaugeline.streaming.consumers import summarize_topic
from gaugeline.streaming.job import RunMode

_GRID = """
    sized AS (
        SELECT *, floor((end_time - start_time) / (1 / rate))::BIGINT AS n FROM series_specs
        WHERE series IS NOT NULL AND start_time BETWEEN 946684800 AND end_time
            AND lo BETWEEN 0 AND hi AND isfinite(rate) AND rate > 0
            AND (shape IN ('random', 'trend')
                 OR shape = 'periodic' AND isfinite(period_samples) AND period_samples > 0)),
    grid AS (
        SELECT *, make_timestamp(floor(start_time + i / rate)::BIGINT * 1000000) AS ts
        FROM (SELECT *, unnest(range(n)) AS i FROM sized))
"""


def _generate_samples_for_shape(
    spark: SparkSession, data_dir: str, shape: str
) -> DataFrame:
    specs = read_table(spark, data_dir, "series_specs")
    return generate_samples(validate_specs(specs.where(col("shape") == shape)))


def series_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate evenly spaced sample timestamps for each valid spec."""
    validated_specs = validate_specs(read_table(spark, data_dir, "series_specs"))
    return sample_grid(validated_specs).select("spec_id", "series", "i", "ts")


SERIES_GRID_SQL = f"WITH {_GRID} SELECT spec_id, series, i, ts FROM grid"


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the trend specs into readings that increase linearly from ``lo`` toward ``hi``."""
    return _generate_samples_for_shape(spark, data_dir, "trend")


SERIES_TREND_SQL = f"""
    WITH {_GRID}
    SELECT spec_id, series, i, ts, (lo + i::HUGEINT * (hi - lo) // n)::BIGINT AS value
    FROM grid WHERE shape = 'trend'
"""


def series_periodic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the periodic specs into readings that follow a triangle wave."""
    return _generate_samples_for_shape(spark, data_dir, "periodic")


SERIES_PERIODIC_SQL = f"""
    WITH {_GRID},
    cycles AS (
        SELECT *, (floor(period_samples / 2) + ceil(period_samples / 2))::HUGEINT AS c
        FROM grid WHERE shape = 'periodic')
    SELECT spec_id, series, i, ts,
        lo + floor(least(i % c, c - i % c) * 2 * (hi - lo) / period_samples)::BIGINT AS value
    FROM cycles
"""


def series_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the random specs into reproducible readings sampled uniformly between the bounds."""
    return _generate_samples_for_shape(spark, data_dir, "random")


def generate_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write replayable series files for the valid specs and return a report covering all specs."""
    output_dir = f"{new_workspace(spark, 'generate')}/series"
    return generate_files(read_table(spark, data_dir, "series_specs"), output_dir)


def generate_replay_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish generated samples, consume them as a stream, and aggregate them per slot."""
    job = create_bounded_job(spark, "synthetic")
    topic = FolderTopic(spark, job.path("topic"), "synthetic", files_per_batch(spark))
    specs = read_table(spark, data_dir, "series_specs")
    publish_samples(specs, topic, job.path("invalid_specs"), delivery="samples")
    read_summaries = summarize_topic(job, topic)
    job.run(RunMode.END)
    return read_summaries()
