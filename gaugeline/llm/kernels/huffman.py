"""Canonical, length-limited Huffman coding with independently decodable blocks."""

from functools import cached_property

import numpy as np

from gaugeline.llm.kernels.arrays import lengths_to_offsets, run_offsets

# A code must fit in a four-byte window when it starts at any bit of the first byte.
LONGEST_CODE = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` by package-merge (Larmore and Hirschberg)."""
    if not 1 <= max_bits <= LONGEST_CODE or len(counts) > 1 << max_bits:
        raise ValueError(f"can't code {len(counts)} ids in up to {max_bits} bits")
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    packages, levels = np.zeros(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate((counts[order], packages))
        merged = np.argsort(weights, kind="stable")
        levels.append(merged < len(counts))
        packages = weights[merged[: len(merged) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    n_selected = 2 * len(counts) - 2
    for is_leaf in reversed(levels):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids = ids[order].astype(np.int64)
        self.lengths = lengths[order].astype(np.int64)
        self.longest = int(self.lengths.max(initial=1))
        # The number of maximum-length bit strings that have each code as a prefix.
        self.spans = 1 << (self.longest - self.lengths)

    @cached_property
    def _by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Encoding tables: each id's code, left-aligned in 64 bits, and its length."""
        size = self.ids.max(initial=0) + 1
        codes = np.zeros(size, np.uint64)
        lengths = np.zeros(size, np.uint8)
        codes[self.ids] = lengths_to_offsets(self.spans)[:-1].view(np.uint64) << (
            64 - self.longest
        )
        lengths[self.ids] = self.lengths
        return codes, lengths

    @cached_property
    def _by_bits(self) -> np.ndarray:
        """Decoding table: ``id << 5 | length`` of the first code in each max-length bit string."""
        entries = self.ids << 5 | self.lengths
        dtype = np.min_scalar_type(entries.max(initial=1 << 16))
        return np.repeat(entries.astype(dtype), self.spans)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[np.ndarray, bytes]:
        """Encode non-empty ``ids``; return every ``block_size``-th bit offset and the bitstream."""
        codes, lengths = self._by_id
        offsets = lengths_to_offsets(lengths[ids])
        starts = offsets[:-1]
        # Shift each code into position across its starting 32-bit word and the next one.
        shifted_codes = codes[ids] >> (starts & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, run_offsets(starts >> 5)[:-1]
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return (
            starts[::block_size],
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
        )

    def decode(
        self, bits: bytes, block_offsets: np.ndarray, block_size: int, count: int
    ) -> np.ndarray:
        """Decode the blocks at ``block_offsets`` in lockstep and return the first ``count`` ids."""
        strided_view = np.ndarray(
            len(bits), ">u4", bytes(bits) + bytes(3), strides=(1,)
        )
        windows = strided_view.astype(np.uint32)
        table = self._by_bits
        offsets = block_offsets.astype(np.int64)
        entries = np.empty((min(block_size, count), len(offsets)), table.dtype)
        for row in entries:
            lookahead = windows.take(offsets >> 3, mode="clip") << (offsets & 7).astype(
                np.uint32
            )
            row[:] = table.take(lookahead >> (32 - self.longest), mode="clip")
            offsets += (row & 31).astype(np.int64)
        return (entries.T.ravel()[:count] >> 5).astype(np.uint32, copy=False)
