"""Substring deduplication: remove passages that occur more than once anywhere in a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gaugeline.llm.kernels.arrays import concat_ranges
from gaugeline.llm.kernels.words import SECOND_BASE, Words, window_hashes
from gaugeline.llm.texts import annotate, replace_spans
from gaugeline.llm.window_counts import BLOCK_BYTES, CountLookup, TextBlocks
from gaugeline.sources.scratch import scratch_tables, materialize_parquet

_INTERVALS_SCHEMA = "text_key BINARY, n_words LONG, n_removed LONG, removed ARRAY<STRUCT<start: INT, end: INT>>"


def remove_repeated_passages(
    docs: DataFrame, window_size: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` every word covered by a duplicated window of ``window_size`` words.

    Words are compared without normalization, ignoring the whitespace between them. Each window gets
    a Rabin-Karp hash, the hashes are counted across the corpus, and overlapping or adjacent repeated
    windows are merged into maximal intervals. All occurrences are removed, including the first one
    and repeats within a single document.

    Adds ``n_words``, ``n_removed`` and ``removed`` (the intervals as code point offsets into the
    original text). A null text stays null, and a text with fewer than ``window_size`` words is
    unchanged. Rows with the same text are duplicates regardless of their ids. Other columns are
    preserved unless they share a name with an output column. Empty input returns no rows.
    """
    if window_size < 1:
        raise ValueError("a window holds at least one word")

    def extract_windows(texts: pa.RecordBatch):
        word_hashes = Words(texts["text"]).hashes()
        hashes = window_hashes(word_hashes, window_size)
        weights = np.repeat(texts["copies"].to_numpy(), hashes.lengths)
        return (
            hashes.values,
            window_hashes(word_hashes, window_size, SECOND_BASE).values,
            weights,
        )

    def build_columns(result: Column) -> dict[str, Column]:
        new_columns = {
            name: result[name] for name in ("n_words", "n_removed", "removed")
        }
        return {
            "text": replace_spans(col("text"), result["removed"], ""),
            **new_columns,
        }

    with scratch_tables(docs.sparkSession) as store:
        intervals = TextBlocks.of(docs, store, block_bytes).map_with_counts(
            extract_windows,
            lambda texts, get_counts: _find_repeated_intervals(
                texts, get_counts, window_size
            ),
            _INTERVALS_SCHEMA,
            store,
        )
        return annotate(docs, materialize_parquet(intervals), build_columns)


def _find_repeated_intervals(
    texts: pa.RecordBatch, get_counts: CountLookup, window_size: int
) -> pa.RecordBatch:
    words = Words(texts["text"])
    hashes = window_hashes(words.hashes(), window_size)
    is_repeated = get_counts(hashes.values) > 1
    text_indices = hashes.owners[is_repeated]
    starts = concat_ranges(words.offsets[:-1], hashes.lengths)[is_repeated]

    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window_size) | (np.diff(text_indices) > 0)
    text_indices = text_indices[is_boundary[:-1]]
    first = starts[is_boundary[:-1]]
    stop = starts[is_boundary[1:]] + window_size

    bounds = words.code_points(text_indices, words.starts[first], words.ends[stop - 1])
    spans = pa.StructArray.from_arrays(
        [bound.astype(np.int32) for bound in bounds], ["start", "end"]
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32)
    columns = {
        "text_key": texts["text_key"],
        "n_words": np.diff(words.offsets),
        "n_removed": np.bincount(text_indices, stop - first, len(texts)).astype(
            np.int64
        ),
        "removed": pa.ListArray.from_arrays(offsets, spans),
    }
    return pa.record_batch(columns)
