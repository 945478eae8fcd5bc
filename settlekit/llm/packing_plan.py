"""Compute a bin-packing plan for a length histogram: the number of sequences per configuration.

This is the configuration linear program of Gilmore and Gomory (1961), solved with multiplicative
updates. Each length has a dual price that rises while it has too few slots and falls while it has
too many. A knapsack over those prices generates candidate configurations, whose usage is in turn
scaled by their value. Runtime depends on the sequence capacity, not on the number of pieces.
"""

import itertools
from collections import Counter, defaultdict

import numpy as np

from settlekit.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# The piece lengths in one sequence, in descending order.
Configuration = tuple[int, ...]

PRICING_PASSES = 128
UPDATES_PER_PASS = 40
PRICE_STEP = 0.05

# A small per-piece penalty makes the knapsack generate short, diverse configurations.
PIECE_CHARGES = (0.1, 0.02, 0.004, 0.0)

# A configuration's initial usage and pruning threshold, as fractions of the demand it serves.
FIRST_USE = 0.02
NEGLIGIBLE_USE = 0.002


def find_best_configurations(
    prices: np.ndarray, has_demand: np.ndarray
) -> set[Configuration]:
    """For each length with demand, find the highest-priced configuration that contains it.

    `prices` is indexed by length, from 0 to the capacity. Lengths without demand act as padding.
    """
    capacity = len(prices) - 1
    prices = np.where(has_demand, prices, 0.0)
    best_value = np.zeros(capacity + 1)
    best_length = [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        candidate_values = prices[space:0:-1] + best_value[:space]
        remainder = candidate_values.argmax()
        best_value[space], best_length[space] = candidate_values[
            remainder
        ], space - int(remainder)

    configurations = set()
    for length in np.flatnonzero(has_demand).tolist():
        selected, space = [length], capacity - length
        while space:
            selected.append(best_length[space])
            space -= best_length[space]
        configurations.add(
            tuple(
                sorted((piece for piece in selected if has_demand[piece]), reverse=True)
            )
        )
    return configurations


def _trim_to_demand(configuration: Configuration, demand: np.ndarray) -> Configuration:
    """Drop the pieces of a configuration that exceed the demand for their length."""
    groups = itertools.groupby(configuration)
    return tuple(
        piece
        for length, group in groups
        for piece in itertools.islice(group, demand[length])
    )


def solve_lp_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return a near-optimal LP solution, mapping each configuration to its fractional usage."""
    normalized_lengths = np.arange(len(demand)) / (len(demand) - 1)
    prices = normalized_lengths
    plan: dict[Configuration, float] = {}
    for penalty in itertools.islice(itertools.cycle(PIECE_CHARGES), PRICING_PASSES):
        penalized_prices = np.maximum(prices - penalty, prices / 2)
        for candidate in sorted(find_best_configurations(penalized_prices, demand > 0)):
            trimmed = _trim_to_demand(candidate, demand)
            plan.setdefault(
                trimmed, FIRST_USE * demand[list(trimmed)].min() / len(trimmed)
            )

        lengths = np.fromiter(itertools.chain.from_iterable(plan), np.int64)
        config_idx = offsets_to_row_indices(
            lengths_to_offsets(np.fromiter(map(len, plan), np.int64))
        )
        usage = np.fromiter(plan.values(), float)
        for _ in range(UPDATES_PER_PASS):
            demand_ratio = demand / np.maximum(
                np.bincount(lengths, usage[config_idx], len(demand)), 1e-12
            )
            usage *= np.bincount(config_idx, (prices * demand_ratio)[lengths])
        prices = np.clip(
            prices * demand_ratio.clip(0.5, 2) ** PRICE_STEP,
            normalized_lengths / 100,
            1.0,
        )

        keep_mask = (
            np.bincount(config_idx, usage[config_idx] / demand[lengths])
            > NEGLIGIBLE_USE
        )
        plan = dict(
            itertools.compress(zip(plan, usage.tolist(), strict=True), keep_mask)
        )
    return plan


def add_by_best_fit(
    plan: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Add pieces to the plan using best-fit decreasing, opening new sequences as needed."""
    capacity = len(demand) - 1
    by_free_space: dict[int, Counter[Configuration]] = defaultdict(Counter)
    for configuration, count in plan.items():
        by_free_space[capacity - sum(configuration)][configuration] += count
    by_free_space[capacity][()] = int(demand.sum())

    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            space = next(
                space
                for space in range(length, capacity + 1)
                if by_free_space.get(space)
            )
            configuration, count = by_free_space[space].popitem()
            pieces_per_sequence = min(space // length, remaining)
            num_sequences = min(count, remaining // pieces_per_sequence)
            if num_sequences < count:
                by_free_space[space][configuration] = count - num_sequences
            extended = tuple(
                sorted(configuration + (length,) * pieces_per_sequence, reverse=True)
            )
            by_free_space[space - pieces_per_sequence * length][
                extended
            ] += num_sequences
            remaining -= num_sequences * pieces_per_sequence
    return Counter(
        {
            c: count
            for group in by_free_space.values()
            for c, count in group.items()
            if c
        }
    )


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return sequence counts per configuration that provide exactly `demand[n]` slots of length n.

    The capacity is the last index of `demand`. The fractional LP solution is rounded down, and the
    remaining pieces are packed using best-fit decreasing.
    """
    plan, remaining = Counter(), demand.copy()
    usage = solve_lp_relaxation(demand) if demand.any() else {}
    for configuration in sorted(usage, reverse=True):
        upper_bounds = (
            remaining[length] // n for length, n in Counter(configuration).items()
        )
        if count := int(min(usage[configuration], *upper_bounds)):
            plan[configuration] = count
            np.subtract.at(remaining, list(configuration), count)
    return add_by_best_fit(plan, remaining)
