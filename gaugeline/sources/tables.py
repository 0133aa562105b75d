"""Output tables: Parquet folders in which each write has its own subfolder.

A write is committed once Spark has created its ``_SUCCESS`` marker, and never modifies another
write's files. A job that fails midway therefore leaves the table unchanged, readers are isolated
from writers, and a replayed micro-batch can detect that its rows are already stored. Only one job
at a time may append to a table; one compaction may run concurrently with it.

Each compaction writes a manifest of the folders that make up the table at that point, so a read
does not need to list writes older than the latest compaction.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from gaugeline.sources import files

Transform = Callable[[DataFrame], DataFrame]
# Predicate on a partition's integer key values.
PartitionFilter = Callable[[tuple[int, ...]], bool]
# Maps each partition, such as ``year=2025/month=1/day=7``, or "" if unpartitioned, to its folders.
PartitionFolders = dict[str, list[str]]

_WRITE_NAME = re.compile(r"write=(\d+)\.(\d+)-(append|replace|compact)-\w+")
_MANIFEST_FILE = "_folders.json"


class Write(NamedTuple):
    """A single write that appends rows, replaces the table, or compacts some of its folders.

    A compaction reuses the ``number`` of the last write it read and increments its ``revision``.
    """

    number: int
    revision: int
    kind: str
    path: str


def _list_write_attempts(spark: SparkSession, path: str) -> Iterator[Write]:
    """List all writes, committed or not, newest first."""
    matches = filter(
        None, map(_WRITE_NAME.fullmatch, files.find(spark, path, "write=*"))
    )
    return (
        Write(int(match[1]), int(match[2]), match[3], f"{path}/{match[0]}")
        for match in matches
    )


def _has_manifest(spark: SparkSession, write: Write) -> bool:
    return write.kind == "compact" and files.exists(
        spark, f"{write.path}/{_MANIFEST_FILE}"
    )


def _iter_active_writes(
    spark: SparkSession, path: str, before: int | None = None
) -> Iterator[Write]:
    """Lazily yield committed writes, newest first, ending with the latest replace or manifest."""
    for write in _list_write_attempts(spark, path):
        is_before_cutoff = before is None or write.number < before
        if is_before_cutoff and files.exists(spark, f"{write.path}/_SUCCESS"):
            yield write
            if write.kind == "replace" or _has_manifest(spark, write):
                return


def current_writes(
    spark: SparkSession, path: str, before: int | None = None
) -> list[Write]:
    """Return a table's active writes, now or before write number ``before``, oldest first."""
    return sorted(_iter_active_writes(spark, path, before))


def _list_partitions(
    spark: SparkSession, write: Write, depth: int | None = None
) -> list[str]:
    """List a write's partition folders at ``depth``, or the leaf ones if the depth is unknown."""
    if depth is not None:
        return (
            list(files.find(spark, write.path, "/".join(["*=*"] * depth)))
            if depth
            else [""]
        )
    partitions, pattern = [], "*=*"
    while next_level := list(files.find(spark, write.path, pattern)):
        partitions, pattern = next_level, f"{pattern}/*=*"
    return partitions or [""] * any(files.find(spark, write.path, "part-*"))


def _resolve_folders(
    spark: SparkSession, writes: Sequence[Write], depth: int | None = None
) -> PartitionFolders:
    folders: PartitionFolders = {}
    for write in writes:
        if _has_manifest(spark, write):
            table_path = write.path.rpartition("/")[0]
            manifest = json.loads(
                files.read_text(spark, f"{write.path}/{_MANIFEST_FILE}")
            )
            folders = {
                name: [f"{table_path}/{path}" for path in paths]
                for name, paths in manifest.items()
            }
            continue
        for partition in _list_partitions(spark, write, depth):
            if write.kind == "compact":
                folders.pop(partition, None)
            folders.setdefault(partition, []).append(
                f"{write.path}/{partition}".rstrip("/")
            )
    return folders


def superseded_folders(
    spark: SparkSession, path: str, whole_writes: bool = False
) -> list[str]:
    """Return the unreferenced folders of a table, which its owner may delete, oldest first."""
    writes = current_writes(spark, path)
    in_use = set(chain(*_resolve_folders(spark, writes[:1]).values()))
    referenced_writes = {
        _WRITE_NAME.match(folder, len(path) + 1)[0] for folder in in_use
    }
    superseded = []
    for write in sorted(
        write
        for write in _list_write_attempts(spark, path)
        if writes and write < writes[0]
    ):
        if write.path.rpartition("/")[2] not in referenced_writes:
            superseded.append(write.path)
        elif not whole_writes and write.path not in in_use:
            folders = (
                f"{write.path}/{partition}"
                for partition in _list_partitions(spark, write)
            )
            superseded += sorted(set(folders) - in_use)
    return superseded


def keep_latest_by(keys: Sequence[str], order_col: str) -> Transform:
    """Return a merge that deduplicates on ``keys``, keeping the row with the max ``order_col``."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in keys]
        return rows.groupBy(*keys).agg(
            *(max_by(name, order_col).alias(name) for name in value_cols)
        )

    return merge


class Table:
    """A table with a declared schema.

    With a ``merge`` function, appends are upserts: each write must already be merged internally,
    and rows from different writes are merged on read or compaction. ``lay_out`` controls how the
    rows of each write are distributed across tasks and files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        merge: Transform | None = None,
        lay_out: Transform | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by
        self._merge = merge
        self._lay_out = lay_out
        self._file_format = file_format
        self._own_folders: set[str] = set()
        self._unread_before: set[str] = set()

    def read(self, before: int | None = None) -> DataFrame:
        """Read a snapshot, now or before write number ``before``. Later writes are not visible."""
        folders = _resolve_folders(
            self.spark, current_writes(self.spark, self.path, before), depth=0
        )
        return self._merged(list(chain(*folders.values())))

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read only the rows of the latest write."""
        last = self.last_write(before)
        return self._load([last.path] if last else [])

    def last_write(self, before: int | None = None) -> Write | None:
        """Return the latest committed write, if any."""
        return next(_iter_active_writes(self.spark, self.path, before), None)

    def next_number(self) -> int:
        """Return the write number that follows the latest committed write."""
        last = self.last_write()
        return last.number + 1 if last else 0

    def appends_since_compaction(self) -> int:
        """Count the appends since the last compaction or replace."""
        writes = _iter_active_writes(self.spark, self.path)
        return sum(1 for _ in takewhile(lambda write: write.kind == "append", writes))

    def append(
        self, rows: DataFrame, number: int | None = None, arranged: bool = False
    ) -> None:
        """Append rows. Idempotent when given a ``number``, such as a micro-batch ID.

        If the rows are already ``arranged``, they are written as is and ``lay_out`` is skipped.
        """
        self._write_next(rows, "append", number, arranged)

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with ``rows``. Idempotent when given a ``number``."""
        self._write_next(rows, "replace", number)

    def compact(self) -> None:
        """Rewrite the table as a single write. Concurrent appends are preserved."""
        writes = current_writes(self.spark, self.path)
        folders = _resolve_folders(self.spark, writes, depth=0)
        self._compact(
            writes,
            folders,
            {name: paths for name, paths in folders.items() if len(paths) > 1},
        )

    def tidy(self, appends: int) -> None:
        """Compact once the append count reaches ``appends``. Required for long-running appenders.

        Then delete this instance's writes that were already superseded after the previous such
        compaction.
        """
        if self.appends_since_compaction() >= appends:
            self._fold(appends)
            superseded = self._own_superseded()
            self._remove(superseded & self._unread_before)
            self._unread_before = superseded

    def discard_own_superseded(self, keep: int) -> None:
        """Delete superseded writes made by this instance, retaining the newest ``keep``."""
        if len(self._own_folders) > keep:
            superseded = sorted(self._own_superseded())
            self._remove(superseded[: max(0, len(superseded) - keep)])

    def _own_superseded(self) -> set[str]:
        return self._own_folders & set(
            superseded_folders(self.spark, self.path, whole_writes=True)
        )

    def _remove(self, own_folders: Iterable[str]) -> None:
        for folder in own_folders:
            files.remove_temp_folder(self.spark, folder)
            self._own_folders.remove(folder)

    def _fold(self, appends: int) -> None:
        """Compact the table, or only its new appends if there is no merge to apply to old rows."""
        if self._merge:
            self.compact()
        else:
            writes = current_writes(self.spark, self.path)
            append_paths = [write.path for write in writes if write.kind == "append"]
            self._compact(
                writes,
                _resolve_folders(self.spark, writes, depth=0),
                {"": append_paths},
            )

    def _compact(
        self,
        writes: Sequence[Write],
        folders: PartitionFolders,
        selected: PartitionFolders,
        transform: Transform = lambda rows: rows,
    ) -> None:
        """Rewrite the ``selected`` subset of the table's ``folders``, applying ``transform``."""
        if not selected:
            return
        target = self._new_folder(writes[-1].number, writes[-1].revision + 1, "compact")
        replaced = set(chain(*selected.values()))
        manifest = {}
        for name, paths in folders.items():
            active_paths = [folder for folder in paths if folder not in replaced]
            if name in selected:
                active_paths.append(f"{target}/{name}".rstrip("/"))
                # Spark does not create a folder for a partition that ends up empty.
                files.make_folder(self.spark, active_paths[-1])
            manifest[name] = [
                folder.removeprefix(f"{self.path}/") for folder in active_paths
            ]
        files.write_text(self.spark, f"{target}/{_MANIFEST_FILE}", json.dumps(manifest))
        self._write(transform(self._merged(sorted(replaced))), target)

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        rows = reader.load(
            [files.escape_glob(folder) for folder in folders], self._file_format
        )
        return rows.selectExpr(self.schema.names)

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        rows = self._load(folders)
        if self._merge and len(folders) > 1:
            rows = self._merge(rows).selectExpr(self.schema.names)
        return rows

    def _write_next(
        self, rows: DataFrame, kind: str, number: int | None, arranged: bool = False
    ) -> None:
        next_number = self.next_number()
        number = next_number if number is None else number
        if number >= next_number:
            self._write(rows, self._new_folder(number, 0, kind), arranged)
        elif number < next_number - 1:
            # Only the last micro-batch is ever replayed, so an older one means a lost checkpoint.
            raise ValueError(
                f"write {number} comes after write {next_number - 1} of {self.path}"
            )

    def _new_folder(self, number: int, revision: int, kind: str) -> str:
        return f"{self.path}/write={number:010d}.{revision:04d}-{kind}-{files.unique_token()}"

    def _write(self, rows: DataFrame, folder: str, arranged: bool = False) -> None:
        rows = self._lay_out(rows) if self._lay_out and not arranged else rows
        writer = rows.selectExpr(self.schema.names).write.partitionBy(
            *self._partition_by
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.save(folder, self._file_format, mode="append")
        self._own_folders.add(folder)


class PartitionedTable(Table):
    """A large table partitioned by integer keys. Rows that merge must share a partition.

    Reads, merges and compactions work per partition, so their cost scales with the data requested
    or changed rather than with the size of the table.
    """

    def read(
        self, before: int | None = None, only: PartitionFilter = lambda _: True
    ) -> DataFrame:
        """Read all partitions, or those matching ``only``. Single-folder ones are not shuffled."""
        folders = self._partitions(current_writes(self.spark, self.path, before))
        selected = [
            paths
            for name, paths in folders.items()
            if only(_parse_partition_keys(name))
        ]
        merged_paths = [paths[0] for paths in selected if len(paths) == 1]
        unmerged_paths = list(chain(*(paths for paths in selected if len(paths) > 1)))
        return self._load(merged_paths).union(self._merged(unmerged_paths))

    def read_matching(
        self, rows: DataFrame, before: int | None = None, merged: bool = True
    ) -> DataFrame:
        """Read the partitions whose keys appear in ``rows``. Only existing keys are collected.

        If ``merged`` is false, rows are returned as stored, without merging across writes.
        """
        folders = self._partitions(current_writes(self.spark, self.path, before))
        if not folders:
            return self._load([])
        keys = list(self._partition_by)
        existing = self.spark.createDataFrame(
            [_parse_partition_keys(name) for name in folders], keys
        )
        matching = set(
            map(
                tuple,
                existing.join(rows.select(keys).distinct(), keys, "semi").collect(),
            )
        )
        if merged:
            return self.read(before, only=matching.__contains__)
        return self.read_unmerged(matching.__contains__, before)

    def read_unmerged(
        self, only: PartitionFilter, before: int | None = None
    ) -> DataFrame:
        """Read the partitions matching ``only`` without merging rows across writes."""
        folders = self._partitions(current_writes(self.spark, self.path, before))
        selected = (
            paths
            for name, paths in folders.items()
            if only(_parse_partition_keys(name))
        )
        return self._load(list(chain(*selected)))

    def compact(self, min_folders: int = 2) -> None:
        """Compact the partitions that span at least ``min_folders`` folders."""
        writes = current_writes(self.spark, self.path)
        folders = self._partitions(writes)
        fragmented = {
            name: paths for name, paths in folders.items() if len(paths) >= min_folders
        }
        self._compact(writes, folders, fragmented)

    def rewrite(self, only: PartitionFilter, transform: Transform) -> None:
        """Rewrite the partitions matching ``only``, applying ``transform`` to their rows."""
        writes = current_writes(self.spark, self.path)
        folders = self._partitions(writes)
        selected = {
            name: paths
            for name, paths in folders.items()
            if only(_parse_partition_keys(name))
        }
        self._compact(writes, folders, selected, transform)

    def _fold(self, appends: int) -> None:
        """Compact only the most fragmented partitions, so an occasional row forces no rewrite."""
        folders = self._partitions(current_writes(self.spark, self.path))
        self.compact(min(appends, max(map(len, folders.values()), default=0)))

    def _partitions(self, writes: Sequence[Write]) -> PartitionFolders:
        return _resolve_folders(self.spark, writes, len(self._partition_by))


def _parse_partition_keys(partition: str) -> tuple[int, ...]:
    return tuple(int(key.partition("=")[2]) for key in partition.split("/"))


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema, partition_by)
    table.replace(rows)
    return table.read()


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read any table's current files, inferring the schema. Upserts are left unmerged."""
    if files.exists(spark, f"{path}/_spark_metadata"):
        return spark.read.parquet(path)
    writes = current_writes(spark, path)
    if not writes:
        raise FileNotFoundError(f"no finished write in table: {path}")
    folders = list(chain(*_resolve_folders(spark, writes).values())) or [
        writes[-1].path
    ]
    reader = spark.read.option("basePath", path)
    return reader.parquet(*map(files.escape_glob, folders)).drop("write")
