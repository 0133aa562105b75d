"""Exact Jaccard self-join over one tile of sets, using set relations to share computation.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(VLDB 2017). Posting lists are grouped into blocks by set size and sorted by position, so a single
check can skip a whole block or its tail. Overlaps are computed incrementally from the cached
overlaps of a highly similar set, checking only the few tokens in their symmetric difference.
"""

from collections.abc import Iterator

import numpy as np

from gaugeline.llm.kernels.arrays import Ragged, concat_ranges, run_offsets


def min_overlap(size, other_size, percent: int):
    """Return the minimum overlap for sets of these sizes to be ``percent``% Jaccard-similar."""
    return -(-percent * (size + other_size) // (100 + percent))


class BlockIndex:
    """Inverted index over set prefixes, with postings grouped into blocks by set size."""

    def __init__(self, tokens, positions, set_ids, sizes, percent: int):
        self.percent = percent
        sizes = sizes[set_ids]
        # Probing sets are at least as large as their matches, so a shorter index prefix suffices.
        indexed = np.flatnonzero(
            positions <= sizes - min_overlap(sizes, sizes, percent)
        )
        order = indexed[
            np.lexsort((positions[indexed], sizes[indexed], tokens[indexed]))
        ]
        bounds = run_offsets(tokens[order], sizes[order])
        self.starts = bounds[:-1]
        self.owners = set_ids[order]
        self.tokens, self.sizes = tokens[order[self.starts]], sizes[order[self.starts]]
        self.places = Ragged(order, bounds).owners << 32 | positions[order]

    def probe(self, tokens: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
        """Return sets no larger than ``size`` that share a token and pass the positional filter."""
        first = np.searchsorted(self.tokens, tokens)
        counts = np.searchsorted(self.tokens, tokens, "right") - first
        blocks = concat_ranges(first, counts)
        sizes = self.sizes[blocks]
        remaining = size - np.repeat(positions, counts)
        required = min_overlap(size, sizes, self.percent)
        eligible = (sizes <= size) & (required <= np.minimum(sizes, remaining))
        blocks = blocks[eligible]
        max_position = (sizes - required)[eligible]
        ends = np.searchsorted(self.places, blocks << 32 | max_position, "right")
        return self.owners[
            concat_ranges(self.starts[blocks], ends - self.starts[blocks])
        ]


class OverlapCache:
    """Cache of pairwise intersection sizes within a tile, for incremental overlap computation."""

    def __init__(self, sets: Ragged):
        codes = np.unique(sets.values, return_inverse=True)[1]
        self.members = np.sort(sets.owners << 32 | codes)
        self.sets = Ragged(self.members & 0xFFFFFFFF, sets.offsets)
        self.known = np.full((len(sets.lengths),) * 2, -1, np.int32)
        np.fill_diagonal(self.known, sets.lengths)

    def derive(
        self, set_id: int, reference_id: int, other_ids: np.ndarray
    ) -> np.ndarray:
        """Compute a set's overlaps with ``other_ids``, reusing any cached for ``reference_id``."""
        codes = self.sets.row(set_id)
        reference_codes = self.sets.row(reference_id)
        added = codes[~self._holds(np.array([reference_id]), codes)[0]]
        removed = reference_codes[~self._holds(np.array([set_id]), reference_codes)[0]]
        overlaps = self.known[reference_id, other_ids]
        can_reuse = (overlaps >= 0) & (len(added) + len(removed) < len(codes))
        overlaps[can_reuse] += self._holds(other_ids[can_reuse], added).sum(axis=1)
        overlaps[can_reuse] -= self._holds(other_ids[can_reuse], removed).sum(axis=1)
        overlaps[~can_reuse] = self._holds(other_ids[~can_reuse], codes).sum(axis=1)
        self.known[set_id, other_ids] = self.known[other_ids, set_id] = overlaps
        return overlaps

    def _holds(self, set_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        keys = set_ids[:, None] << 32 | codes
        return (
            self.members.take(np.searchsorted(self.members, keys), mode="clip") == keys
        )


def similar_sets(
    sets: Ragged,
    sizes: np.ndarray,
    prefixes: Ragged,
    percent: int,
    components: np.ndarray | None,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(set_id, earlier_set_id, overlap)`` for similar sets that share a prefix token.

    Sets must be sorted by ascending ``sizes``. Each row of ``sets`` is a suffix of a set in global
    token order, excluding tokens unique to that set; ``prefixes`` holds indices into that row.
    If given, ``components`` labels the known connected components, and only pairs that merge two
    components are yielded.
    """
    set_ids = prefixes.owners
    tokens = Ragged(
        sets.values[sets.offsets[set_ids] + prefixes.values], prefixes.offsets
    )
    positions = Ragged(
        prefixes.values + (sizes - sets.lengths)[set_ids], prefixes.offsets
    )
    index = BlockIndex(tokens.values, positions.values, set_ids, sizes, percent)
    cache = OverlapCache(sets)
    labels = np.arange(len(sizes)) if components is None else components.copy()

    for i in range(1, len(sizes)):
        hits = np.bincount(index.probe(tokens.row(i), positions.row(i), sizes[i]))[:i]
        if not hits.any():
            continue
        nearest = hits.argmax()
        candidates = np.flatnonzero(hits)
        # Verify the best candidate first: merging with its component often skips all the others.
        for other_ids in (np.array([nearest]), candidates[candidates != nearest]):
            other_ids = other_ids[labels[other_ids] != labels[i]]
            if not len(other_ids):
                continue
            overlaps = cache.derive(i, nearest, other_ids)
            is_similar = overlaps >= min_overlap(sizes[i], sizes[other_ids], percent)
            for j, overlap in zip(
                other_ids[is_similar].tolist(), overlaps[is_similar].tolist()
            ):
                if labels[j] != labels[i]:
                    yield i, j, overlap
                    if components is not None:
                        labels[labels == labels[i]] = labels[j]
