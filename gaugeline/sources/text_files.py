"""Text file I/O: rule files, and series files with one ``timestamp value`` line per reading."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    replace,
    row_number,
    sha2,
    unix_seconds,
    url_decode,
    when,
)

from gaugeline.operators.salting import salted_join
from gaugeline.operators.series_files import SUFFIX, with_series_name
from gaugeline.operators.spread import repartition_by_hash
from gaugeline.sources import files, task_files
from gaugeline.sources.tables import Table, current_writes

_LINES_SCHEMA = "file_path STRING, line_no BIGINT, line STRING"
_LINES_PER_BATCH = 10_000

# A generated series is stored in files, or folders of part files, named series=<name> with special
# characters escaped as %XX. A name that might exceed 255 bytes once escaped is replaced by its
# digest and recorded in a lookup table.
_DIGEST_SUFFIX = ".sha256"
_SERIES_FOLDER_PATTERN = r"(?s)/series=([^/]*)(?:/[^/]+)?\z"
_ESCAPED_CHAR_PATTERN = re.compile(r"[^\w.\x80-\U0010ffff-]")
_MAX_ESCAPED_NAME_BYTES = 240
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, *paths: str, names: str = "*") -> DataFrame:
    """Read files and folders as ``file_path, line_no, line``, numbering each file's lines from 1.

    Large files are still read in parallel: lines are numbered within their split and then offset
    by the line count of the preceding splits.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=names)
    lines = reader.text([files.escape_glob(path) for path in paths]).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    running_total = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    line_counts = lines.groupBy("file_path", "split").count()
    offsets = line_counts.select(
        "file_path", "split", (running_total - col("count")).alias("shift")
    )
    split_window = Window.partitionBy("file_path", "split").orderBy("position")
    return (
        lines.withColumn("position", monotonically_increasing_id())
        .withColumn("place", row_number().over(split_window))
        .join(offsets, ["file_path", "split"])
        .selectExpr("file_path", "shift + place AS line_no", "line")
    )


def read_lines_of_any_name(
    spark: SparkSession, path: str, suffix: str = ""
) -> DataFrame:
    """Like :func:`read_lines`, for every file at or below ``path`` whose name ends in ``suffix``.

    Spark's text source skips names that start with ``_`` or ``.`` and fails on a colon, so each
    such file is streamed by a task instead.
    """
    readable, unreadable = _split_paths_by_readability(
        spark, files.status(spark, path), suffix
    )
    if readable and not unreadable:
        return read_lines(spark, *readable, names=f"*{suffix}")
    paths = spark.createDataFrame(
        pa.table({"file_path": pa.array(unreadable, pa.string())})
    )
    lines = repartition_by_hash(paths, "file_path").mapInArrow(
        _stream_lines, _LINES_SCHEMA
    )
    return (
        lines.union(read_lines(spark, *readable, names=f"*{suffix}"))
        if readable
        else lines
    )


def _split_paths_by_readability(
    spark: SparkSession, entry: files.Entry, suffix: str, is_unreadable: bool = False
) -> tuple[list[str], list[str]]:
    """Return the topmost folders and files that Spark can read, and the files that it can't."""
    name = entry.path.rpartition("/")[2]
    is_unreadable = is_unreadable or name.startswith(("_", ".")) or ":" in name
    if not entry.is_folder:
        matching = [entry.path] if name.endswith(suffix) else []
        return ([], matching) if is_unreadable else (matching, [])
    readable = []
    unreadable = []
    is_fully_readable = True
    for child in files.list_entries(spark, entry.path):
        child_readable, child_unreadable = _split_paths_by_readability(
            spark, child, suffix, is_unreadable
        )
        readable += child_readable
        unreadable += child_unreadable
        is_fully_readable &= child_readable == [child.path]
    return [entry.path] if readable and is_fully_readable else readable, unreadable


def _stream_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        for numbered_lines in batched(
            enumerate(task_files.read_lines(path), 1), _LINES_PER_BATCH
        ):
            line_numbers, lines = zip(*numbered_lines)
            columns = {
                "file_path": [path] * len(lines),
                "line_no": line_numbers,
                "line": lines,
            }
            yield pa.record_batch(columns)


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one rule file as ``line_no, line``."""
    files.require_exists(spark, path, "rule file")
    return read_lines_of_any_name(spark, path).drop("file_path")


def read_series_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every series file below a folder as ``file_path, line_no, line, series``.

    Accepts uploaded ``<series>.data`` files as well as the output of :func:`write_series_files`.
    """
    files.require_exists(spark, folder, "folder of series files")
    # Writes are found by a glob, which would fail on an uploaded file name containing a colon.
    subfolders = (
        entry.path for entry in files.list_entries(spark, folder) if entry.is_folder
    )
    has_writes = any(
        path.rpartition("/")[2].startswith("write=") for path in subfolders
    )
    if not (writes := has_writes and current_writes(spark, folder.rstrip("/"))):
        return with_series_name(read_lines_of_any_name(spark, folder, SUFFIX))
    escaped_name = regexp_extract("file_path", _SERIES_FOLDER_PATTERN, 1)
    stored_name = url_decode(replace(escaped_name, lit("+"), lit("%2B")))
    lines = read_lines(spark, *(write.path for write in writes)).withColumn(
        "filed_as", stored_name
    )
    series = left("filed_as", length("filed_as") - len(SUFFIX))
    if (long_names := _long_names_table(spark, folder)).last_write():
        lines = salted_join(
            lines, long_names.read().distinct(), ["filed_as"], "line_no", "left"
        )
        series = coalesce("series", series)
    return lines.select("file_path", "line_no", "line", series.alias("series"))


def write_series_files(readings: DataFrame, folder: str) -> None:
    """Overwrite a folder's series files with the readings, truncating timestamps to seconds.

    Each task writes its own part of a series, so a large series never bottlenecks on one writer.
    """
    spark = readings.sparkSession
    digest = concat(sha2("series", 256), lit(_DIGEST_SUFFIX))
    long_names = readings.where(_is_name_too_long()).select(
        "series", digest.alias("filed_as")
    )
    if not long_names.isEmpty():
        _long_names_table(spark, folder).append(long_names.distinct())
    lines = readings.select(
        when(_is_name_too_long(), digest)
        .otherwise(concat("series", lit(SUFFIX)))
        .alias("series"),
        concat_ws(" ", unix_seconds("ts"), "value").alias("line"),
        "ts",
    ).sortWithinPartitions("series", "ts")
    schema = "series STRING, line STRING"
    table_cls = _MountedSeriesFiles if files.is_local(spark, folder) else Table
    table_cls(spark, folder, schema, ["series"], file_format="text").replace(lines)


class _MountedSeriesFiles(Table):
    """Series files on a local or mounted file system, with one folder per task.

    On such a file system, Spark's writer would spawn several processes per series and then commit
    the series one at a time on the driver. A failed task's folder stays hidden.
    """

    def _write(self, rows: DataFrame, folder: str, arranged: bool = False) -> None:
        files.make_folder(self.spark, folder)
        write_part = partial(_write_part, files.qualify_path(self.spark, folder))
        parts = rows.select("series", "line").mapInArrow(write_part, "name STRING")
        for [name] in parts.collect():
            files.rename(self.spark, f"{folder}/_{name}", f"{folder}/{name}")
        files.write_text(self.spark, f"{folder}/_SUCCESS", "")


def _write_part(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write lines that are sorted by series into a hidden folder, and yield its final name."""
    name = f"part-{files.unique_token()}"
    has_files = False
    for series, chunks in groupby(_join_lines_by_series(batches), itemgetter(0)):
        escaped_name = _ESCAPED_CHAR_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", series
        )
        with task_files.create(f"{folder}/_{name}/series={escaped_name}") as output:
            for _, text in chunks:
                output.write(f"{text}\n".encode())
        has_files = True
    if has_files:
        yield pa.record_batch({"name": [name]})


def _join_lines_by_series(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, str]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["series"].fill_null(_NULL_PARTITION))
        lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["line"])
        chunks = pc.binary_join(lines, pa.scalar("\n", batch["line"].type))
        yield from zip(runs.values.to_pylist(), chunks.to_pylist())


def _is_name_too_long() -> Column:
    max_escaped_chars = regexp_count("series", lit(r"[\p{Punct}\p{Cntrl} ]"))
    return octet_length("series") + 2 * max_escaped_chars > _MAX_ESCAPED_NAME_BYTES


def _long_names_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark, f"{folder.rstrip('/')}/long_names", "filed_as STRING, series STRING"
    )
