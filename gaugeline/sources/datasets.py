"""Readers for input tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    return stream_parquet(
        spark,
        table_path(data_dir, name),
        schemas.TABLE_SCHEMAS[name],
        max_files_per_trigger,
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the files that land in a directory, oldest first."""
    files.require_exists(spark, path, "stream input")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source rejects a single-file path but accepts a glob pattern that matches it.
    parent, separator, name = files.escape_glob(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
