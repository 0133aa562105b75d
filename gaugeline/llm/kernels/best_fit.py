"""Best-fit-decreasing bin packing on a histogram of item sizes."""

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple


@dataclass
class _Node:
    room: int
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


def _split(node: _Node | None, key: int) -> tuple[_Node | None, _Node | None]:
    """Split a treap into nodes with ``room < key`` and nodes with ``room >= key``."""
    if node is None:
        return None, None
    if node.room < key:
        node.right, upper = _split(node.right, key)
        return node, upper
    lower, node.left = _split(node.left, key)
    return lower, node


def _merge(lower: _Node | None, upper: _Node | None) -> _Node | None:
    if lower is None or upper is None:
        return lower or upper
    if lower.priority > upper.priority:
        lower.right = _merge(lower.right, upper)
        return lower
    upper.left = _merge(lower, upper.left)
    return upper


class BinTreap:
    """Bins indexed by free space in a treap, a search tree balanced by random priorities."""

    def __init__(self):
        self._root: _Node | None = None
        self._bins: dict[int, list[int]] = {}
        self._priorities = random.Random(0)

    def add(self, bin_id: int, free_space: int) -> None:
        if free_space not in self._bins:
            lower, upper = _split(self._root, free_space)
            self._root = _merge(
                _merge(lower, _Node(free_space, self._priorities.random())), upper
            )
        self._bins.setdefault(free_space, []).append(bin_id)

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the fullest bin that fits ``size``, if any, and return its id and free space."""
        node, best = self._root, None
        while node:
            best, node = (node, node.left) if node.room >= size else (best, node.right)
        return best and self._pop(best.room)

    def pop_emptiest(self) -> tuple[int, int]:
        """Remove the emptiest bin and return its id and free space."""
        node = self._root
        while node.right:
            node = node.right
        return self._pop(node.room)

    def _pop(self, free_space: int) -> tuple[int, int]:
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            del self._bins[free_space]
            lower, upper = _split(self._root, free_space)
            self._root = _merge(lower, _split(upper, free_space + 1)[1])
        return bin_id, free_space


class Placement(NamedTuple):
    """Assigns ``taken`` items of one ``size``, from index ``first``, to ``bin`` at ``offset``."""

    size: int
    first: int
    taken: int
    bin: int
    offset: int


def best_fit_decreasing(
    histogram: Iterable[tuple[int, int]], capacity: int, n_bins: int | None = None
) -> Iterator[Placement]:
    """Assign each item, largest first, to the fullest bin with enough free space.

    ``histogram`` lists positive sizes in descending order with their counts. A bin remains the best
    fit for same-size items until no more fit, so they are placed in bulk rather than one at a time.
    An item that fits no existing bin opens a new one, even if it exceeds ``capacity``. Once
    ``n_bins`` bins are open, it overfills the emptiest bin instead.
    """
    tree, n_open = BinTreap(), 0
    for size, count in histogram:
        n_placed = 0
        while n_placed < count:
            if best_bin := tree.pop_tightest(size):
                bin_id, free_space = best_bin
            elif n_open == n_bins:
                bin_id, free_space = tree.pop_emptiest()
            else:
                bin_id = n_open
                free_space = capacity
                n_open = n_open + 1
            n_items = min(count - n_placed, max(free_space // size, 1))
            yield Placement(size, n_placed, n_items, bin_id, capacity - free_space)
            tree.add(bin_id, free_space - n_items * size)
            n_placed += n_items
