"""Compute exact corpus-wide counts of word windows (n-grams) and join them back to their texts.

Texts are deduplicated and grouped into blocks. Each block pre-aggregates its windows and shuffles
the packed hashes to buckets, so a block emits a window once no matter how frequent it is. Each
bucket sums the partial counts and returns only the windows that occur more than once.

A window is identified by one 64-bit hash and assigned to a bucket by a second, independent hash.
Two windows are therefore conflated only if they collide among the million or so windows in one
bucket or block, which affects about one window in 10^13 regardless of corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    first,
    monotonically_increasing_id,
    octet_length,
)

from gaugeline.llm.kernels.arrays import (
    Ragged,
    chunks,
    lengths_to_offsets,
    run_offsets,
    split_by_key,
)
from gaugeline.llm.texts import document_id, text_key, text_or_empty
from gaugeline.session import get_shuffle_partitions
from gaugeline.sources.scratch import Store

BLOCK_BYTES = 4 << 20
# Block size grows with the square root of the corpus size (63 MB at 100 TB), so each block has this
# many bytes of text, about six windows, per bucket. This bounds skew: a window present in every
# block grows its bucket by only a sixth.
_BYTES_PER_PARCEL = 40

# Returns the hashes, bucketing hashes and weights of the windows in a batch of texts.
WindowExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Returns the corpus-wide weighted count of each given hash.
CountLookup = Callable[[np.ndarray], np.ndarray]

_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class TextBlocks:
    """The distinct texts of a corpus: ``block, text_id, text_key, first_id, copies, text``."""

    texts: DataFrame
    n_blocks: int
    block_bytes: int

    @classmethod
    def of(
        cls, docs: DataFrame, store: Store, block_bytes: int = BLOCK_BYTES
    ) -> "TextBlocks":
        """Deduplicate the texts and assign each an id and a block.

        Texts are in hash order, so blocks with equal row counts have similar sizes in bytes.
        """
        distinct = docs.select(text_key(), document_id(), text_or_empty()).groupBy(
            "text_key"
        )
        distinct = distinct.agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("text").alias("text"),
        )
        new_columns = {
            "text_id": monotonically_increasing_id(),
            "size": octet_length("text") + 1,
        }
        texts = store(distinct.withColumns(new_columns))
        n_texts, n_bytes = texts.selectExpr(
            "count(*)", "coalesce(sum(size), 0)"
        ).first()
        block_bytes = max(block_bytes, isqrt(_BYTES_PER_PARCEL * n_bytes))
        n_blocks = n_bytes // block_bytes + 1
        block = expr(f"text_id div {n_texts // n_blocks + 1}")
        return cls(texts.drop("size").withColumn("block", block), n_blocks, block_bytes)

    def map_with_counts(
        self,
        extract_windows: WindowExtractor,
        process_batch: Callable[[pa.RecordBatch, CountLookup], pa.RecordBatch],
        schema: str,
        store: Store,
    ) -> DataFrame:
        """Count windows across all texts, then call ``process_batch`` on each batch with the counts."""
        n_buckets = max(
            self.n_blocks, 4 * get_shuffle_partitions(self.texts.sparkSession)
        )
        chunk_bytes = 2 * self.block_bytes

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in chunks(
                    split_by_key(batch, batch["block"].to_numpy()), "text", chunk_bytes
                ):
                    yield _to_buckets(
                        texts["block"][0], *extract_windows(texts), n_buckets
                    )

        def process_block(texts: pa.Table, repeat_counts: pa.Table) -> pa.Table:
            get_counts = _count_lookup(repeat_counts)
            batches = chunks(texts.to_batches(), "text", chunk_bytes)
            return pa.Table.from_batches(
                [process_batch(batch, get_counts) for batch in batches]
            )

        counts_schema = "block LONG, hashes BINARY, counts BINARY"
        partial_counts = self.texts.mapInArrow(
            emit_partial_counts, f"bucket LONG, {counts_schema}"
        )
        repeat_counts = store(
            partial_counts.groupBy("bucket").applyInArrow(
                _count_bucket_repeats, counts_schema
            )
        )
        blocks = self.texts.groupBy("block").cogroup(repeat_counts.groupBy("block"))
        return blocks.applyInArrow(process_block, schema)


def _sum_weights_by_hash(
    hashes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of ``hashes`` and the offsets and total weights of equal-hash runs."""
    order = np.argsort(hashes)
    bounds = run_offsets(hashes[order])
    totals = np.diff(lengths_to_offsets(weights[order])[bounds])
    return order, bounds, np.minimum(totals, _MAX_COUNT).astype(np.uint32)


def _to_buckets(
    block: pa.Scalar,
    hashes: np.ndarray,
    bucket_hashes: np.ndarray,
    weights: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    order, bounds, counts = _sum_weights_by_hash(hashes, weights)
    unique_indices = order[bounds[:-1]]
    buckets = ((bucket_hashes[unique_indices] >> 32) * np.uint64(n_buckets) >> 32).view(
        np.int64
    )
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    bounds = run_offsets(buckets[order])
    columns = {
        "bucket": buckets[order[bounds[:-1]]],
        "block": pa.repeat(block, len(bounds) - 1),
        "hashes": Ragged(hashes[unique_indices[order]], bounds).to_binary(),
        "counts": Ragged(counts[order], bounds).to_binary(),
    }
    return pa.record_batch(columns)


def _count_bucket_repeats(bucket: pa.Table) -> pa.Table:
    hashes = Ragged.from_binary(bucket["hashes"], np.uint64)
    weights = Ragged.from_binary(bucket["counts"], np.uint32).values
    order, bounds, counts = _sum_weights_by_hash(hashes.values, weights)
    totals = np.empty_like(weights)
    totals[order] = np.repeat(counts, np.diff(bounds))
    repeated = hashes.where(totals > 1)
    columns = {
        "block": bucket["block"],
        "hashes": repeated.to_binary(),
        "counts": Ragged(totals[totals > 1], repeated.offsets).to_binary(),
    }
    return pa.table(columns).filter(repeated.lengths > 0)


def _count_lookup(repeat_counts: pa.Table) -> CountLookup:
    keys = Ragged.from_binary(repeat_counts["hashes"], np.uint64).values
    order = np.argsort(keys)
    keys, counts = (
        keys[order],
        Ragged.from_binary(repeat_counts["counts"], np.uint32).values[order],
    )

    def get_counts(hashes: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.ones(len(hashes), np.uint32)
        indices = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where(keys[indices] == hashes, counts[indices], 1)

    return get_counts
