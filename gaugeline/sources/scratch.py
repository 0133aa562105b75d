"""Scratch storage that is shared by all executors and survives executor failures."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugeline.session import runs_locally, using_settings
from gaugeline.sources.files import remove_temp_folder, unique_token

Store = Callable[[DataFrame], DataFrame]

# Shuffle files aren't needed once a table is written, so free their disk space immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not runs_locally(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gaugeline-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique directory path for the tables and streaming checkpoints of one job run."""
    return f"{get_checkpoint_dir(spark)}/gaugeline/{label}-{unique_token()}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage as compressed Parquet, which allows column pruning."""
    return _write_and_read(df, new_workspace(df.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize_parquet`` whose tables are deleted on context exit."""
    scratch_dir = new_workspace(spark, "scratch")
    try:
        yield lambda df: _write_and_read(df, f"{scratch_dir}/{unique_token()}")
    finally:
        remove_temp_folder(spark, scratch_dir)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with using_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
