"""On-disk storage for token ids, compressed with a single corpus-wide Huffman code.

A store is a folder with three parts:

``code``
    A Parquet table of ``id, bits``, holding the canonical Huffman code lengths.
``ids-*.huf``
    The documents, in ascending order when the files are sorted by name. Each file is a sequence of
    frames. A frame is little-endian and contains: ``GLH1``; the CRC-32 of its body, the document
    count and the tokens per block (u32 each); and the body. The body holds each document's id (i64),
    token count (u32) and null-id flag (u8), then the bit offset of each block (u64), then the codes,
    most significant bit first.
``index``
    A Parquet table of ``file, offset, size, n_ids, start`` for each frame. It is written last and
    acts as the manifest, so orphan files from failed or retried tasks are never read.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from gaugeline.llm.kernels.arrays import (
    Ragged,
    chunks,
    lengths_to_offsets,
    split_by_key,
)
from gaugeline.llm.kernels.huffman import HuffmanCode, code_lengths
from gaugeline.llm.texts import document_id, text_or_empty
from gaugeline.llm.tokenization import ID_TYPE, TextEncoder
from gaugeline.operators.scans import prefix_scan, exclusive_prefix_sum
from gaugeline.operators.spread import repartition_by_hash
from gaugeline.sources import files, task_files
from gaugeline.sources.scratch import scratch_tables

_MAGIC, _HEADER = b"GLH1", "<4sIII"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_ids", "<u4"), ("no_id", "?")])


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    max_code_bits: int = 20,
    block_ids: int = 512,
    frame_ids: int = 1 << 20,
) -> None:
    """Encode ``docs`` into a new store at ``folder``, in ascending order of ``doc_id``.

    A null text is encoded as just the end-of-document token, and a very long text produces an
    oversized frame. Every row is stored: null ids sort last, and ties on id are broken by a hash of
    the text. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"a store needs a new folder: {folder}")
    folder = files.qualify_path(spark, folder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in encoder.encode(batches):
            yield batch.drop_columns("text").append_column("ids", ids.to_binary())

    texts = docs.select(document_id(), text_or_empty())
    texts = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    ranked = texts.withColumn("rank", monotonically_increasing_id())
    with scratch_tables(spark) as store:
        tokens = store(
            ranked.mapInArrow(tokenize, "doc_id LONG, rank LONG, ids BINARY")
        )
        code = _fit_huffman_code(tokens, max_code_bits)
        code_table = pa.table({"id": code.ids, "bits": code.lengths})
        spark.createDataFrame(code_table).coalesce(1).write.parquet(f"{folder}/code")
        frames = tokens.mapInArrow(
            lambda batches: _write_files(
                _iter_frames(batches, frame_ids), folder, code, block_ids
            ),
            "file STRING, offset LONG, size LONG, n_ids LONG, rank LONG",
        )
        page = shiftright("rank", 32)
        start = exclusive_prefix_sum(col("n_ids"))
        index = prefix_scan(store(frames), [], page, ["rank"], start=start)
        index.drop("rank").write.parquet(f"{folder}/index")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a store into ``doc_id, start, n_tokens, ids``; ``start`` is the global token offset.

    Reading a corrupt frame raises an error.
    """
    folder = files.qualify_path(spark, folder)
    code_table = spark.read.parquet(files.escape_glob(f"{folder}/code")).toArrow()
    code = HuffmanCode(code_table["id"].to_numpy(), code_table["bits"].to_numpy())

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (row for batch in batches for row in batch.to_pylist()):
            location = f"{folder}/{frame['file']}", frame["offset"], frame["size"]
            documents, ids = _decode_frame(task_files.read_range(*location), code)
            columns = {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["no_id"].copy()
                ),
                "start": frame["start"] + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(),
            }
            yield pa.record_batch(columns)

    index = repartition_by_hash(
        spark.read.parquet(files.escape_glob(f"{folder}/index")), "start"
    )
    return index.mapInArrow(
        read_frames, "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
    )


def _fit_huffman_code(tokens: DataFrame, max_code_bits: int) -> HuffmanCode:
    """Build a Huffman code from token counts, collecting one row per distinct id to the driver."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in chunks(batches, "ids", 8 << 20):
            counts = np.bincount(
                Ragged.from_binary(batch["ids"], ID_TYPE).values, None, len(total)
            )
            counts[: len(total)] += total
            total = counts
        yield pa.record_batch({"id": np.flatnonzero(total), "n": total[total > 0]})

    partial_counts = tokens.select("ids").mapInArrow(count_ids, "id LONG, n LONG")
    counts = (
        partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow().sort_by("id")
    )
    return HuffmanCode(
        counts["id"].to_numpy(), code_lengths(counts["n"].to_numpy(), max_code_bits)
    )


def _iter_frames(
    batches: Iterator[pa.RecordBatch], frame_ids: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each frame's documents, keyed by the first rank of their run of consecutive ranks."""
    run_start = next_rank = None
    for batch in batches:
        runs = split_by_key(batch, batch["rank"].to_numpy() - np.arange(len(batch)))
        for frame in chunks(runs, "ids", frame_ids * ID_TYPE.itemsize):
            rank = frame["rank"][0].as_py()
            run_start = run_start if rank == next_rank else rank
            next_rank = rank + len(frame)
            yield run_start, frame


def _write_files(
    frames: Iterator[tuple[int, pa.RecordBatch]],
    folder: str,
    code: HuffmanCode,
    block_ids: int,
) -> Iterator[pa.RecordBatch]:
    """Write one file per run of consecutive documents and yield index entries for its frames."""
    for run_start, run in groupby(frames, key=lambda entry: entry[0]):
        filename = f"ids-{run_start:016x}-{files.unique_token()}.huf"
        index_entries = []
        with task_files.create(f"{folder}/{filename}") as output:
            for _, frame in run:
                ids, rank = (
                    Ragged.from_binary(frame["ids"], ID_TYPE),
                    frame["rank"][0].as_py(),
                )
                data = _encode_frame(frame["doc_id"], ids, code, block_ids)
                location = {
                    "file": filename,
                    "offset": output.tell(),
                    "size": len(data),
                }
                index_entries.append(
                    {**location, "n_ids": len(ids.values), "rank": rank}
                )
                output.write(data)
        yield pa.RecordBatch.from_pylist(index_entries)


def _encode_frame(
    doc_ids: pa.Array, ids: Ragged, code: HuffmanCode, block_ids: int
) -> bytes:
    fields = [doc_ids.fill_null(0), ids.lengths, doc_ids.is_null()]
    documents = np.rec.fromarrays(
        [np.asarray(field) for field in fields], _DOCUMENT_DTYPE
    )
    block_offsets, bits = code.encode(ids.values, block_ids)
    body = documents.tobytes() + block_offsets.astype("<u8").tobytes() + bits
    return (
        struct.pack(_HEADER, _MAGIC, zlib.crc32(body), len(documents), block_ids) + body
    )


def _decode_frame(data: bytes, code: HuffmanCode) -> tuple[np.ndarray, Ragged]:
    magic, checksum, n_documents, block_ids = struct.unpack_from(_HEADER, data)
    body = memoryview(data)[struct.calcsize(_HEADER) :]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("a frame of the token store is damaged")
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
    offsets = lengths_to_offsets(documents["n_ids"])
    block_offsets = np.frombuffer(
        body, "<u8", -(-offsets[-1] // block_ids), documents.nbytes
    )
    bits = body[documents.nbytes + block_offsets.nbytes :]
    ids = code.decode(bits, block_offsets, block_ids, offsets[-1])
    return documents, Ragged(ids.astype(ID_TYPE, copy=False), offsets)
