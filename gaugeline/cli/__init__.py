"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gaugeline.cli import batch, streams
from gaugeline.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a Spark session if none is given."""
    parser = ArgumentParser(
        "gaugeline", description="Capture, monitor and analyse sensor data."
    )
    parser.add_argument(
        "--master", help="Spark master, where spark-submit doesn't set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    streams.add_commands(subparsers)
    batch.add_commands(subparsers)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugeline").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(options.master), options)
    except FileNotFoundError as error:
        parser.error(str(error))
