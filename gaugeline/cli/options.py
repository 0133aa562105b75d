"""Command-line arguments shared by several subcommands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from gaugeline.sources.topics import FolderTopic, KafkaTopic, Topic


def add_command(
    subparsers, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand named after ``handler``, using its docstring as the help text."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_topic(parser: ArgumentParser) -> None:
    """Add the arguments that :func:`open_topic` reads."""
    parser.add_argument("--topic", required=True, help="name of the topic")
    transport = parser.add_mutually_exclusive_group(required=True)
    transport.add_argument("--brokers", help="Kafka bootstrap servers")
    transport.add_argument(
        "--topic-folder", help="folder of Parquet files in place of Kafka"
    )


def open_topic(
    spark: SparkSession, options: Namespace, batch_size: int | None = None
) -> Topic:
    """Return the Kafka or folder-backed topic specified by the arguments."""
    if options.brokers:
        return KafkaTopic(spark, options.brokers, options.topic, batch_size)
    return FolderTopic(spark, options.topic_folder, options.topic, batch_size)


def add_archive(parser: ArgumentParser) -> None:
    """Add the ``--archive`` path argument."""
    parser.add_argument("--archive", required=True, help="folder of the archive")
