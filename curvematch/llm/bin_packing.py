"""Best-fit-decreasing bin packing over a histogram of item sizes.

The best-fit bin for an item remains the best fit for that size until it runs out of space, so equal-sized items are
placed in bulk. Runtime scales with the number of distinct sizes and bins, not the number of items.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from heapq import heappop, heappush
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of `n_items` items to `bin`, starting at index `first` among the items of that `size`."""

    size: int
    first: int
    n_items: int
    bin: int


class OpenBin(NamedTuple):
    room: int
    number: int


class _Node(NamedTuple):
    key: OpenBin
    left: "_Node | None"
    right: "_Node | None"
    height: int


class OpenBins:
    """An AVL tree of bins, ordered by remaining capacity and then by bin number."""

    def __init__(self) -> None:
        self._root = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: OpenBin) -> None:
        self._root = _insert(self._root, key)

    def take_tightest(self, size: int) -> OpenBin | None:
        """Remove and return the bin with the smallest remaining capacity that still fits `size`."""
        self._root, key = _pop_best_fit(self._root, size)
        return key


def best_fit_decreasing(
    counts_by_size: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign each item, largest first, to the fullest bin that fits it. Items above `capacity` get their own bin."""
    bins, n_bins = OpenBins(), 0
    for size, count in sorted(counts_by_size.items(), reverse=True):
        offset = 0
        while offset < count:
            free_space, bin_id = bins.take_tightest(size) or OpenBin(
                max(capacity, size), n_bins
            )
            n_items = min(count - offset, free_space // size) if size else count
            yield Placement(size, offset, n_items, bin_id)
            bins.add(OpenBin(free_space - n_items * size, bin_id))
            offset = offset + n_items
            n_bins = max(n_bins, bin_id + 1)


def find_min_capacity(counts_by_size: Mapping[int, int], n_bins: int) -> int:
    """Find a locally minimal capacity: the packing needs at most `n_bins` at this capacity and more just below it."""
    remaining_size = sum(size * count for size, count in counts_by_size.items())
    remaining_bins = n_bins
    for size, count in sorted(counts_by_size.items(), reverse=True):
        if size * remaining_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_bins = remaining_bins - count
    lower_bound = -(-remaining_size // remaining_bins)

    def is_feasible(slack: int) -> bool:
        return all(
            placement.bin < n_bins
            for placement in best_fit_decreasing(counts_by_size, lower_bound + slack)
        )

    max_slack = 1
    while not is_feasible(max_slack):
        max_slack *= 2
    return lower_bound + bisect_left(
        range(max_slack), True, lo=max_slack // 2, key=is_feasible
    )


def rebalance_bins(placements: Iterable[Placement], n_bins: int) -> Iterator[Placement]:
    """Rebalance across all `n_bins` by moving items from the fullest bins to the emptiest while that reduces skew.

    Afterwards, no bin's load exceeds the minimum load by more than the size of its own smallest nonzero item.
    """
    contents = [Counter() for _ in range(n_bins)]
    loads = [0] * n_bins
    for placement in placements:
        contents[placement.bin][placement.size] += placement.n_items
        loads[placement.bin] += placement.size * placement.n_items
    # Both heaps use lazy deletion: an entry is stale once its bin's load has changed.
    min_heap, max_heap = (
        sorted((sign * load, bin_id) for bin_id, load in enumerate(loads))
        for sign in (1, -1)
    )
    while max_heap:
        while min_heap[0][0] != loads[min_heap[0][1]]:
            heappop(min_heap)
        (neg_load, source), (min_load, target) = heappop(max_heap), min_heap[0]
        if -neg_load == loads[source] and (
            move := _find_rebalancing_move(contents[source], loads[source] - min_load)
        ):
            size, n_items = move
            for bin_id, delta in ((source, -n_items), (target, n_items)):
                contents[bin_id][size] += delta
                loads[bin_id] += delta * size
                heappush(min_heap, (loads[bin_id], bin_id))
                heappush(max_heap, (-loads[bin_id], bin_id))

    n_placed = Counter()
    for bin_id, counts_by_size in enumerate(contents):
        for size, n_items in (+counts_by_size).items():
            yield Placement(size, n_placed[size], n_items, bin_id)
            n_placed[size] += n_items


def _find_rebalancing_move(
    counts_by_size: Mapping[int, int], gap: int
) -> tuple[int, int] | None:
    """Return the (size, count) move whose total is closest to half of `gap`, or None if no item narrows the gap."""
    moves = [
        (size, min(n, gap // (2 * size) or 1))
        for size, n in counts_by_size.items()
        if n and 0 < size < gap
    ]
    return min(
        moves, key=lambda move: (abs(gap - 2 * move[0] * move[1]), move), default=None
    )


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(key: OpenBin, left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, 1 + max(_height(left), _height(right)))


def _rotate_right(node: _Node) -> _Node:
    return _make_node(
        node.left.key, node.left.left, _make_node(node.key, node.left.right, node.right)
    )


def _rotate_left(node: _Node) -> _Node:
    return _make_node(
        node.right.key,
        _make_node(node.key, node.left, node.right.left),
        node.right.right,
    )


def _rebalance_node(key: OpenBin, left: _Node | None, right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        needs_double_rotation = _height(left.right) > _height(left.left)
        return _rotate_right(
            _make_node(
                key, _rotate_left(left) if needs_double_rotation else left, right
            )
        )
    if _height(right) > _height(left) + 1:
        needs_double_rotation = _height(right.left) > _height(right.right)
        return _rotate_left(
            _make_node(
                key, left, _rotate_right(right) if needs_double_rotation else right
            )
        )
    return _make_node(key, left, right)


def _insert(node: _Node | None, key: OpenBin) -> _Node:
    if node is None:
        return _make_node(key, None, None)
    if key < node.key:
        return _rebalance_node(node.key, _insert(node.left, key), node.right)
    return _rebalance_node(node.key, node.left, _insert(node.right, key))


def _pop_best_fit(node: _Node | None, size: int) -> tuple[_Node | None, OpenBin | None]:
    """Remove the first bin with at least `size` remaining capacity. Return the updated tree and that bin."""
    if node is None:
        return None, None
    if node.key.room < size:
        right, best_fit = _pop_best_fit(node.right, size)
        return _rebalance_node(node.key, node.left, right), best_fit
    left, best_fit = _pop_best_fit(node.left, size)
    if best_fit:
        return _rebalance_node(node.key, left, node.right), best_fit
    right, successor = _pop_best_fit(node.right, size)
    return (_rebalance_node(successor, left, right) if successor else left), node.key
