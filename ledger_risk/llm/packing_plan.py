"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram.

The plan is built from the piece count per length, and identical sequences share one layout. Its
cost and size therefore depend on the capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The LP solver stops within this relative tolerance of the optimum, or at the step limit per size.
_TOLERANCE = 1e-4
_STEPS_PER_SIZE = 40


class Layout(NamedTuple):
    """`copies` identical sequences, each with `runs` of (length, times) and `room` free tokens."""

    room: int
    copies: int
    runs: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, times: int, copies: int) -> "Layout":
        """Return a layout of `copies` sequences, each extended by `times` pieces of `length`."""
        return Layout(self.room - length * times, copies, (*self.runs, (length, times)))


def _take_pieces(
    queue: deque[tuple[int, int]], limit: int
) -> Iterator[tuple[int, int]]:
    """Pop up to `limit` pieces from the front of a queue of (length, count) pairs."""
    while limit and queue:
        length, count = queue.popleft()
        taken = min(count, limit)
        if taken < count:
            queue.appendleft((length, count - taken))
        limit -= taken
        yield length, taken


def build_linear_groups(
    counts: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split the pieces, longest first, into equal-count groups keyed by their rounded-up size."""
    queue = deque(sorted(counts.items(), reverse=True))
    group_size = -(-sum(counts.values()) // num_groups)
    queues_by_size = {}
    while queue:
        queues_by_size.setdefault(queue[0][0], deque()).extend(
            _take_pieces(queue, group_size)
        )
    return queues_by_size


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the count of each of the ascending `sizes` that maximizes a sequence's total price."""
    # A size priced no higher than a smaller one is dominated and can be skipped.
    candidates = np.flatnonzero(
        prices > np.maximum.accumulate(np.append(0, prices[:-1]))
    )
    lengths = sizes[candidates]
    values = prices[candidates]
    step = sizes[candidates[0]]
    # The best total for `remaining` tokens is at `capacity + remaining`; negatives are infeasible.
    best = np.append(np.full(capacity, -np.inf), np.zeros(capacity + step))
    windows = np.lib.stride_tricks.sliding_window_view(best, step)
    for start in range(capacity + step, 2 * capacity + 1, step):
        best[start : start + step] = (windows[start - lengths] + values[:, None]).max(
            axis=0
        )
    configuration = np.zeros(len(sizes))
    remaining = capacity
    while remaining >= step:
        choice = np.argmax(best[capacity + remaining - lengths] + values)
        configuration[candidates[choice]] += 1
        remaining -= lengths[choice]
    return configuration


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the configuration LP using the simplex method with column generation.

    Returns:
        A matrix with one row per configuration, holding its count of each of the ascending
        `sizes`, and the fractional number of sequences that use each configuration.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly, since equal demands could make the simplex method cycle.
    amounts = inverse @ (demands * (1 + 1e-7 * np.sqrt(np.arange(2, len(sizes) + 2))))
    for _ in range(_STEPS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + _TOLERANCE:
            break
        nonzero = np.flatnonzero(entering)
        direction = inverse[:, nonzero] @ entering[nonzero]
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(amounts[candidates] / direction[candidates])]
        pivot_row = inverse[leaving] / direction[leaving]
        amount = amounts[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        amounts -= direction * amount
        basis[leaving], inverse[leaving], amounts[leaving] = entering, pivot_row, amount
    return basis.astype(np.int64), np.maximum(inverse @ demands, 0)


def _fill_configurations(queues: dict[int, deque], capacity: int) -> Iterator[Layout]:
    """Round the LP solution down and fill each configuration with pieces popped from `queues`."""
    sizes = np.array(sorted(queues))
    demands = np.array([sum(count for _, count in queues[size]) for size in sizes])
    for configuration, amount in zip(*solve_configuration_lp(sizes, demands, capacity)):
        slots = np.repeat(sizes, configuration).tolist()
        max_copies = [
            sum(count for _, count in queues[size]) // slots.count(size)
            for size in slots
        ]
        layouts = [Layout(capacity, min(int(amount + 1e-6), *max_copies))]
        for size in reversed(slots):
            layouts = [
                layout.adding(length, 1, copies)
                for layout in layouts
                for length, copies in _take_pieces(queues[size], layout.copies)
            ]
        yield from layouts


def _pack_best_fit_decreasing(
    layouts: list[Layout], counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Add each piece, longest first, to the fullest sequence that fits it, or start a new one."""
    layouts = sorted(layouts)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            index = bisect_left(layouts, (length,))
            best_fit = (
                layouts.pop(index) if index < len(layouts) else Layout(capacity, count)
            )
            times = min(best_fit.room // length, count)
            copies = min(best_fit.copies, count // times)
            insort(layouts, best_fit.adding(length, times, copies))
            if best_fit.runs and copies < best_fit.copies:
                insort(layouts, best_fit._replace(copies=best_fit.copies - copies))
            count -= times * copies
    return layouts


def plan_layouts(
    counts: Mapping[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[Layout]:
    """Return layouts that together hold exactly the pieces in the length histogram `counts`.

    Pieces longer than `small_fraction` of the capacity are rounded up to at most `num_groups`
    sizes and packed using the optimal configurations for those sizes. Small pieces, and any left
    over after rounding the LP solution, are then packed by best fit.
    """
    large_counts = {
        length: n
        for length, n in counts.items()
        if small_fraction < length / capacity < 1
    }
    queues = build_linear_groups(large_counts, num_groups)
    layouts = list(_fill_configurations(queues, capacity)) if queues else []
    remaining_counts = Counter(
        {length: n for length, n in counts.items() if length not in large_counts}
    )
    for queue in queues.values():
        for length, count in queue:
            remaining_counts[length] += count
    return _pack_best_fit_decreasing(layouts, remaining_counts, capacity)
