"""Subcommands that run batch jobs and queries."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.analytics.lookups import with_time_rank
from gaugeline.cli.options import add_archive, add_command, add_topic, open_topic
from gaugeline.functions.time import GRAINS
from gaugeline.jobs import cleaning, maintenance, publishing
from gaugeline.operators.messages import DIALECTS
from gaugeline.plans.catalog import all_queries
from gaugeline.sources import files
from gaugeline.sources.archive import Archive
from gaugeline.sources.tables import store, superseded_folders
from gaugeline.sources.text_files import read_series_files


def generate(spark: SparkSession, options: Namespace) -> None:
    """Generate series files from series specs and report the result for each spec."""
    report = publishing.generate_files(
        _read_specs(spark, options), options.folder, options.seed
    )
    _write_or_show(report, options)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Generate samples from series specs and publish them directly to a topic."""
    topic = open_topic(spark, options)
    publishing.publish_samples(
        _read_specs(spark, options), topic, options.quarantine, options.seed
    )


def replay(spark: SparkSession, options: Namespace) -> None:
    """Publish a folder of series files to a topic."""
    lines = read_series_files(spark, options.folder)
    publishing.replay_files(lines, open_topic(spark, options), options.quarantine)


def republish(spark: SparkSession, options: Namespace) -> None:
    """Publish the archive to a topic."""
    archive = Archive.existing(spark, options.archive)
    publishing.republish(archive, open_topic(spark, options), options.dialect)


def inspect(spark: SparkSession, options: Namespace) -> None:
    """Show the messages in a topic."""
    _write_or_show(open_topic(spark, options).read(), options)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Merge a folder of series files into the archive."""
    lines = read_series_files(spark, options.folder)
    outcomes = maintenance.backfill(
        Archive(spark, options.archive), lines, options.quarantine
    )
    _write_or_show(outcomes.groupBy("outcome").count(), options)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the archive's upserts into a single write."""
    Archive.existing(spark, options.archive).compact()


def retain(spark: SparkSession, options: Namespace) -> None:
    """Replace archived readings older than a cutoff with hourly summaries."""
    archive = Archive.existing(spark, options.archive)
    maintenance.RetentionManager(archive, options.summaries).apply(options.cutoff)


def statistics(spark: SparkSession, options: Namespace) -> None:
    """Write archive statistics per series and calendar period, including hourly summaries."""
    retention = maintenance.RetentionManager(
        Archive.existing(spark, options.archive), options.summaries
    )
    hourly = retention.hourly.read()
    maintenance.write_statistics(
        retention.read_raw(), options.output, options.grains, hourly
    )


def clean(spark: SparkSession, options: Namespace) -> None:
    """Copy the archive's valid readings to a clean archive and quarantine the rest."""
    if files.qualify_path(spark, options.output) == files.qualify_path(
        spark, options.archive
    ):
        raise ValueError("the clean archive needs a folder of its own")
    readings = Archive.existing(spark, options.archive).read()
    cleaning.clean_readings(
        readings, Archive(spark, options.output), options.quarantine
    )


def scan(spark: SparkSession, options: Namespace) -> None:
    """Read one series from the archive over a time range."""
    archive = Archive.existing(spark, options.archive)
    readings = archive.read_range(options.series, options.start, options.end)
    _write_or_show(with_time_rank(readings), options)


def superseded(spark: SparkSession, options: Namespace) -> None:
    """List the folders of a table that are no longer read and may be deleted."""
    for folder in superseded_folders(spark, options.table):
        print(folder)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a data folder."""
    _write_or_show(all_queries()[options.name](spark, options.data_dir), options)


def add_commands(subparsers) -> None:
    """Register the batch subcommands."""
    publishing_cmds = (generate, publish, replay, republish, inspect)
    archive_cmds = (backfill, compact, retain, statistics, clean, scan)
    parsers = {
        cmd: add_command(subparsers, cmd)
        for cmd in (*publishing_cmds, *archive_cmds, superseded, query)
    }
    for cmd in (publish, replay, republish, inspect):
        add_topic(parsers[cmd])
    for cmd in (republish, *archive_cmds):
        add_archive(parsers[cmd])
    for cmd in (generate, publish):
        parsers[cmd].add_argument("specs", help="Parquet table of series specs")
        parsers[cmd].add_argument(
            "--seed", type=int, default=0, help="selects the random draws"
        )
    for cmd in (generate, replay, backfill):
        parsers[cmd].add_argument("folder", help="folder of series files")
    for cmd in (publish, replay, backfill, clean):
        parsers[cmd].add_argument(
            "--quarantine", required=True, help="table for refused input"
        )
    for cmd in (generate, inspect, backfill, scan, query):
        parsers[cmd].add_argument(
            "--output", help="table for the result, instead of a preview"
        )
    for cmd in (retain, statistics):
        parsers[cmd].add_argument(
            "--summaries", help="hourly summaries, if not in the archive"
        )
    parsers[republish].add_argument("--dialect", choices=DIALECTS, default="numeric")
    parsers[retain].add_argument("--cutoff", required=True, type=datetime.fromisoformat)
    parsers[statistics].add_argument(
        "--output", required=True, help="table for the statistics"
    )
    parsers[statistics].add_argument(
        "--grains", nargs="+", choices=GRAINS, default=GRAINS
    )
    parsers[clean].add_argument(
        "--output", required=True, help="folder of the clean archive"
    )
    parsers[scan].add_argument("series")
    parsers[scan].add_argument(
        "start", type=datetime.fromisoformat, help="inclusive; UTC if bare"
    )
    parsers[scan].add_argument(
        "end", type=datetime.fromisoformat, help="exclusive; UTC if bare"
    )
    parsers[superseded].add_argument("table", help="folder of the table")
    parsers[query].add_argument(
        "name", choices=all_queries(), metavar="NAME", help="%(choices)s"
    )
    parsers[query].add_argument(
        "data_dir", help="folder with a <table>.parquet for each input"
    )


def _read_specs(spark: SparkSession, options: Namespace) -> DataFrame:
    files.require_exists(spark, options.specs, "table of series specs")
    return spark.read.schema(schemas.TABLE_SCHEMAS["series_specs"]).parquet(
        options.specs
    )


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        store(result, options.output)
    else:
        result.show(truncate=False)
