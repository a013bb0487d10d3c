"""Bin packing of integer lengths, by branch and bound over whole fillings.

The problem is stated by how many items there are of each length, so its size depends on the
capacity, not on the number of items. A filling is chosen around the largest item left and
repeated as often as its lengths allow; each such step uses up at least one length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Partial fillings looked at per step, and branches tried in all, before the best found is taken.
SEARCHED_PARTS = 400
SEARCHED_STEPS = 4_000
#: Fillings of one step that are branched on.
BRANCHES = 3

Filling = dict[int, int]  # length -> items of it


def complete_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, Filling]]:
    """Pack ``counts[length]`` items of each length; return (repetitions, filling) steps.

    The first descent takes the best-fitting filling at each step and gives the first incumbent.
    Other branches are followed while the space that they have wasted leaves room for fewer bins
    than the incumbent has. The search ends when no packing can have fewer bins, or after
    SEARCHED_STEPS steps; every item is packed in any case.
    """
    counts = {length: n for length, n in counts.items() if n}
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    used = sum(length * n for length, n in counts.items())
    least, best, best_bins = fewest_bins(counts, capacity), [], None
    path: list[tuple[int, Filling]] = []
    branches = [_fillings(counts, capacity)] if counts else []
    bins = waste = steps = 0
    while branches:
        step = next(branches[-1], None)
        if step is None or best_bins is not None and steps >= SEARCHED_STEPS:
            branches.pop()
            if path:
                times, filling = path.pop()
                bins, waste = bins - times, waste - times * _space(filling, capacity)
                for length, n in filling.items():
                    counts[length] = counts.get(length, 0) + times * n
            continue
        times = min(counts[length] // n for length, n in step.items())
        lost = waste + times * _space(step, capacity)
        if best_bins is not None and lost > (best_bins - 1) * capacity - used:
            continue
        steps += 1
        for length, n in step.items():
            counts[length] -= times * n
            if not counts[length]:
                del counts[length]
        path.append((times, step))
        bins, waste = bins + times, lost
        if counts:
            branches.append(_fillings(counts, capacity))
            continue
        if best_bins is None or bins < best_bins:
            best, best_bins = list(path), bins
        if best_bins == least:
            break
        branches.append(iter(()))  # go back
    return best


def fewest_bins(counts: dict[int, int], capacity: int) -> int:
    """A number of bins that no packing can beat.

    Items larger than half a bin need one each. For every limit, those that leave less than the
    limit free take no item of that size or more, and such items must fit beside the others or
    into bins of their own.
    """
    n = np.zeros(capacity + 2, np.int64)
    n[[*counts]] = [*counts.values()]
    items, volume = np.cumsum(n), np.cumsum(n * np.arange(capacity + 2))
    half, limit = capacity // 2, np.arange(1, capacity // 2 + 2)
    shared = items[capacity - limit] - items[half]                    # large, but with room for the limit
    room = shared * capacity - (volume[capacity - limit] - volume[half])
    small = volume[half] - volume[np.minimum(limit, half + 1) - 1]
    return int(items[-1] - items[half] + max(0, *(-((room - small) // capacity)).tolist()))


def _space(filling: Filling, capacity: int) -> int:
    return capacity - sum(length * n for length, n in filling.items())


def _fillings(counts: dict[int, int], capacity: int) -> Iterator[Filling]:
    """Undominated fillings around the largest item, the fullest first; of equally full ones,
    the one with the larger items."""
    largest = max(counts)
    present = sum(1 << length for length in counts)
    left = {**counts, largest: counts[largest] - 1}
    found: list[tuple[int, int, list[int]]] = []
    looked = 0
    stack = [(capacity - largest, largest, [largest])]
    while stack and looked < SEARCHED_PARTS:
        space, below, items = stack.pop()
        looked += 1
        fits = present & ((2 << min(space, below)) - 1)
        while fits and items.count(fits.bit_length() - 1) - (fits.bit_length() - 1 == largest) >= left[fits.bit_length() - 1]:
            fits ^= 1 << fits.bit_length() - 1
        if not fits:
            found.append((space, len(found), items))
            if not space and len(found) >= BRANCHES:
                break
            continue
        length = fits.bit_length() - 1
        if len(items) > 1 or length > 1:
            stack.append((space, length - 1, items))  # later: without this length
        stack.append((space - length, length, [*items, length]))
    chosen = 0
    for space, _, items in sorted(found):
        if chosen < BRANCHES and (not chosen or not _dominated(items, space, present, left)):
            chosen += 1
            yield {length: items.count(length) for length in dict.fromkeys(items)}


def _dominated(items: list[int], space: int, present: int, left: dict[int, int]) -> bool:
    """Whether one larger item could take the place of some items beside the largest: then
    another filling is as good, and leaves smaller items for later."""
    one = several = 0
    for length in items[1:]:
        several |= (one | several) << length
        one |= 1 << length
    spare = present
    for length in set(items[1:]):
        if items.count(length) >= left[length]:
            spare &= ~(1 << length)
    return bool(several & spare) or any((one | several) << extra & spare for extra in range(1, space + 1))
