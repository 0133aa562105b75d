"""Jobs that produce readings: series files from specs, and messages from files or the archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeline.operators import generation, messages, series_files
from gaugeline.sources.archive import Archive
from gaugeline.sources.tables import store
from gaugeline.sources.text_files import write_series_files
from gaugeline.sources.topics import Topic


def parse_and_quarantine(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse lines from series files, quarantine the rejected lines, and return the readings."""
    parsed = series_files.parse_lines(lines)
    store(series_files.get_rejected_lines(parsed), quarantine_path)
    return parsed.where("is_reading")


def replay_files(lines: DataFrame, topic: Topic, quarantine_path: str) -> None:
    """Publish each data line in the string dialect, keeping its timestamp and value verbatim."""
    readings = parse_and_quarantine(lines, quarantine_path)
    payload = messages.build_payload(col("timestamp_text"), col("value_text"))
    topic.publish(readings.select(payload))


def republish(archive: Archive, topic: Topic, dialect: str = "numeric") -> None:
    """Publish every archived reading so that historical data can be reprocessed."""
    topic.publish(messages.encode(archive.read(), dialect))


def generate_files(specs: DataFrame, output_dir: str, seed: int = 0) -> DataFrame:
    """Overwrite the series files with samples from valid specs and return a report on all specs."""
    validated = generation.validate_specs(specs)
    write_series_files(generation.generate_samples(validated, seed), output_dir)
    return generation.spec_report(validated)


def publish_samples(
    specs: DataFrame,
    topic: Topic,
    report_path: str,
    seed: int = 0,
    delivery: str | None = None,
) -> None:
    """Publish samples from valid specs in the string dialect; write invalid specs to a report."""
    validated = generation.validate_specs(specs)
    store(validated.where("NOT valid").drop("valid", "n"), report_path)
    topic.publish(
        messages.encode(generation.generate_samples(validated, seed), "string"),
        delivery,
    )
