"""Recover document boundaries from flat token files, which have separators but no index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, expr

from gaugeline.operators.scans import (
    exclusive_prefix_max,
    prefix_scan,
    exclusive_prefix_sum,
)
from gaugeline.operators.spread import explode_count, repartition_by_hash
from gaugeline.sources import task_files
from gaugeline.sources.files import escape_glob
from gaugeline.sources.scratch import materialize_parquet

_BLOCKS_PER_PAGE = 256
_BLOCKS_SCHEMA = "path STRING, block LONG, ends ARRAY<LONG>, n_ends LONG, last_end LONG, cut_off BOOLEAN"


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    dtype: str = "<u2",
    header_bytes: int = 0,
    file_glob: str = "*.bin",
    block_ids: int = 1 << 21,
) -> DataFrame:
    """Return one row per document in the files under ``folder`` that match ``file_glob``.

    After ``header_bytes``, each file is an array of token ids of NumPy type ``dtype``, with each
    document terminated by ``separator``. Files are split into blocks of ``block_ids`` tokens that
    are scanned independently. A prefix scan then gives each block the number of documents that ended
    before it and the end offset of the last one, so documents can span any number of blocks and
    files can be any size.

    The output columns are ``path``, ``ordinal`` (the document's index in its file), ``start`` (its
    offset in tokens), ``n_tokens`` (including the separator) and ``terminated``. Tokens after a
    file's last separator form an unterminated document, and a separator directly after another is a
    one-token document. Empty files and folders produce no rows. A file truncated in the middle of an
    id raises an error. Following Spark convention, files whose names start with ``_`` or ``.`` are
    treated as incomplete and skipped.
    """
    id_bytes = np.dtype(dtype).itemsize

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            n_ids, trailing_bytes = divmod(block["length"] - header_bytes, id_bytes)
            if trailing_bytes:
                raise ValueError(
                    f"{block['path']} ends inside an id of {id_bytes} bytes"
                )
            start = block["block"] * block_ids
            count = min(block_ids, n_ids - start)
            data = task_files.read_range(
                block["path"], header_bytes + start * id_bytes, count * id_bytes
            )
            is_end = np.frombuffer(data, dtype) == separator
            is_unterminated = start + count == n_ids and not is_end[-1]
            is_end[-1] |= is_unterminated
            ends = start + 1 + np.flatnonzero(is_end)
            columns = {
                "path": [block["path"]],
                "block": [block["block"]],
                "ends": pa.array([ends], pa.list_(pa.int64())),
                "n_ends": [len(ends)],
                "last_end": [ends.max(initial=0)],
                "cut_off": [is_unterminated],
            }
            yield pa.record_batch(columns)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=file_glob, recursiveFileLookup=True
    )
    files = reader.load(escape_glob(folder)).select("path", "length")
    n_blocks = ceil((col("length") - header_bytes) / (block_ids * id_bytes))
    blocks = repartition_by_hash(
        explode_count(files, "path", n_blocks, "block"), "path", "block"
    )
    blocks_with_offsets = prefix_scan(
        materialize_parquet(blocks.mapInArrow(scan_blocks, _BLOCKS_SCHEMA)),
        keys=["path"],
        page=expr(f"block div {_BLOCKS_PER_PAGE}"),
        order=["block"],
        ended=exclusive_prefix_sum(col("n_ends")),
        open_since=exclusive_prefix_max(col("last_end")),
    )
    return blocks_with_offsets.selectExpr(
        "*", "posexplode(ends) AS (place, stop)"
    ).selectExpr(
        "path",
        "ended + place AS ordinal",
        "coalesce(get(ends, place - 1), open_since) AS start",
        "stop - start AS n_tokens",
        "NOT cut_off OR stop < last_end AS terminated",
    )
