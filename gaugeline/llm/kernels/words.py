"""Vectorised word splitting and hashing over batches of UTF-8 text."""

import numpy as np
import pyarrow as pa

from gaugeline.llm.kernels.arrays import Ragged, lengths_to_offsets, concat_ranges

# Odd multipliers of two independent polynomial hashes modulo 2^64.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer with full avalanche."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class Words:
    """Word boundaries for a batch of texts, split on ASCII whitespace.

    ``starts`` and ``ends`` are byte offsets into the concatenated texts. Text ``i`` contains words
    ``offsets[i]:offsets[i + 1]``. If given, ``translation`` maps each byte before splitting.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, translation: bytes | None = None
    ):
        data, self.text_offsets = Ragged.from_binary(texts)
        self._utf8 = data
        if translation:
            data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
        self.data = data
        in_word = np.concatenate(
            ([False], (data != 32) & (data - np.uint8(9) > 4), [False])
        )
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def hashes(self) -> Ragged:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        u64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(u64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            counts = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, counts)
            offsets = 8 * concat_ranges(1, counts)
            masks = _LOW_BYTES[np.minimum(lengths[word_idx] - offsets, 8)]
            salts = offsets.view(np.uint64) * np.uint64(FIRST_BASE)
            block_hashes = splitmix64(
                (u64_view[self.starts[word_idx] + offsets] & masks) + salts
            )
            hashes[long_words] += np.add.reduceat(
                block_hashes, lengths_to_offsets(counts)[:-1]
            )
        return Ragged(splitmix64(hashes + lengths.view(np.uint64)), self.offsets)

    def code_points(
        self, rows: np.ndarray, *byte_positions: np.ndarray
    ) -> list[np.ndarray]:
        """Convert byte positions to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero(self._utf8 & 0xC0 == 0x80)
        text_starts = self.text_offsets[rows]
        text_starts = text_starts - np.searchsorted(continuations, text_starts)
        return [
            pos - np.searchsorted(continuations, pos) - text_starts
            for pos in byte_positions
        ]


def window_hashes(
    words: Ragged, width: int, base: int = FIRST_BASE, whole_if_short: bool = False
) -> Ragged:
    """Compute the Rabin-Karp hash of every sliding window of ``width`` words in each row.

    Hashes are derived from a single prefix sum, so the cost is independent of the width. With
    ``whole_if_short``, a non-empty row with fewer than ``width`` words is hashed as one window.
    """
    lengths = words.lengths
    widths = (
        np.clip(lengths, 1, width) if whole_if_short else np.full(len(lengths), width)
    )
    counts = np.maximum(lengths - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    powers, inverses = (
        np.cumprod(np.full(len(words.values), factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.values * powers)))
    hashes = (sums[starts + np.repeat(widths, counts)] - sums[starts]) * inverses[
        starts
    ]
    return Ragged(hashes, lengths_to_offsets(counts))
