"""Build a bin-packing plan from a histogram of piece lengths using linear grouping (de la Vega and Lueker, 1981).

1. Sort large pieces into groups of equal cardinality and round each up to its group's maximum length.
2. Solve a linear program to find the best configurations for this small set of sizes.
3. Replace the rounded sizes with the actual lengths.
4. Pack small pieces, and the few left over from rounding the fractional solution, using best-fit decreasing.

Sequences with identical contents are planned together as one run, so the plan's size depends only on the capacity,
not on the number of pieces.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from gradestar.llm.configurations import solve_configuration_lp


class Run(NamedTuple):
    """A group of sequences with the same ``contents``, as (length, copies) pairs, and remaining capacity ``room``."""

    sequences: int
    room: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, num_sequences: int, length: int, copies: int = 1) -> "Run":
        """Return a run of ``num_sequences`` of these sequences, each extended by ``copies`` pieces of ``length``."""
        return Run(
            num_sequences,
            self.room - length * copies,
            (*self.contents, (length, copies)),
        )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Run]:
    """Return runs that pack exactly the histogram's pieces. Lengths up to ``small_share * capacity`` count as small."""
    remaining_counts = Counter(histogram)
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    runs = list(_pack_large(large_counts, capacity, groups)) if large_counts else []
    for run in runs:
        for length, copies in run.contents:
            remaining_counts[length] -= copies * run.sequences
    return _pack_best_fit(runs, +remaining_counts, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Return each group's (length, count) pairs, keyed by rounded size. Groups with the same key are merged."""
    cardinality = -(-sum(histogram.values()) // groups)
    groups_by_size = defaultdict(deque)
    rounded_size = 0
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            groups_by_size[rounded_size].append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return groups_by_size


def _pack_large(
    histogram: Mapping[int, int], capacity: int, groups: int
) -> Iterator[Run]:
    groups_by_size = build_linear_groups(histogram, groups)
    sizes = np.array(list(groups_by_size))
    counts = np.array(
        [sum(count for _, count in group) for group in groups_by_size.values()]
    )
    for configuration, num_sequences in solve_configuration_lp(sizes, counts, capacity):
        runs = [Run(int(num_sequences), capacity)]
        slot_sizes = np.repeat(sizes, configuration).tolist()
        # If there are several slots, leave the smallest to the best-fit pass. Its piece is still guaranteed to fit,
        # and the slack from rounding up the other slots can go to a longer piece instead of being wasted.
        for size in slot_sizes[:-1] or slot_sizes:
            runs = [
                filled_run
                for run in runs
                for filled_run in _fill_from_group(run, groups_by_size[size])
            ]
        yield from (run for run in runs if run.contents)


def _fill_from_group(run: Run, group: deque[tuple[int, int]]) -> Iterator[Run]:
    """Consume pieces from ``group``, adding one to each sequence in the run at its actual length."""
    num_unfilled = run.sequences
    while num_unfilled and group:
        length, count = group.popleft()
        num_assigned = min(count, num_unfilled)
        if num_assigned < count:
            group.appendleft((length, count - num_assigned))
        num_unfilled -= num_assigned
        yield run.adding(num_assigned, length)
    if num_unfilled:
        yield run._replace(sequences=num_unfilled)


def _pack_best_fit(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Assign each piece to the fullest sequence it fits in (best-fit decreasing), processing a whole run at a time."""
    runs_by_free_space = [[] for _ in range(capacity + 1)]
    for run in runs:
        runs_by_free_space[run.room].append(run)
    runs_by_free_space[capacity].append(Run(sum(histogram.values()), capacity))

    for length, count in sorted(histogram.items(), reverse=True):
        free_space = length
        while count:
            while not runs_by_free_space[free_space]:
                free_space += 1
            run = runs_by_free_space[free_space].pop()
            copies = min(free_space // length, count)
            num_used = min(run.sequences, count // copies)
            runs_by_free_space[free_space - copies * length].append(
                run.adding(num_used, length, copies)
            )
            if num_used < run.sequences:
                runs_by_free_space[free_space].append(
                    run._replace(sequences=run.sequences - num_used)
                )
            count -= num_used * copies
    return [run for bucket in runs_by_free_space[:capacity] for run in bucket]
