"""Batched Smith-Waterman local alignment of word sequence pairs."""

from itertools import pairwise

import numpy as np

from gaugeline.llm.kernels.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

MATCH, MISMATCH, GAP = 2, -1, -1

_BATCH_CELLS = 1 << 17


def align(items: Ragged, passages: Ragged) -> np.ndarray:
    """Return the score, passage start and passage end of each row's best local alignment.

    Pairs of similar length are padded to a common shape and aligned as one vectorized batch.
    """
    order = np.argsort(items.lengths + passages.lengths)
    sizes = (items.lengths + passages.lengths)[order] + 1
    bounds = run_offsets(
        lengths_to_offsets(sizes)[:-1] // _BATCH_CELLS, np.log2(sizes).astype(int)
    )
    results = np.zeros((3, len(order)), np.int64)
    for start, stop in pairwise(bounds):
        rows = order[start:stop]
        results[:, rows] = _align_padded(
            *_pad_rows(items.take(rows)), *_pad_rows(passages.take(rows))
        )
    return results


def _pad_rows(rows: Ragged) -> tuple[np.ndarray, np.ndarray]:
    lengths = rows.lengths
    matrix = np.zeros((len(lengths), lengths.max()), rows.values.dtype)
    matrix[rows.owners, concat_ranges(0, lengths)] = rows.values
    return matrix, np.arange(lengths.max()) < lengths[:, None]


def _align_padded(items, item_mask, passages, passage_mask) -> tuple[np.ndarray, ...]:
    # Each cell packs the score (high bits) and start column (low bits), so one max selects both.
    scale = 1 << 32
    initial_row = np.arange(passages.shape[1] + 1)
    gap_penalties = initial_row * GAP * scale
    row = best = np.tile(initial_row, (len(items), 1))
    for word, is_word in zip(items.T, item_mask.T):
        is_match = (passages == word[:, None]) & passage_mask & is_word[:, None]
        diagonal = row[:, :-1] + np.where(is_match, MATCH * scale, MISMATCH * scale)
        row = np.maximum(row + GAP * scale, initial_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        # With a linear gap penalty, horizontal gaps reduce to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        best = np.maximum(best, row)
    best_cell = best.max(axis=1)
    return best_cell // scale, best_cell % scale, best.argmax(axis=1)
