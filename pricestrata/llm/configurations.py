"""Bin packing on a histogram of chunk lengths using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP assigns each
configuration a fractional count so as to cover the histogram with the fewest sequences (Gilmore
and Gomory, 1961). It is solved approximately by multiplicative weights (Plotkin, Shmoys and
Tardos, 1995): each iteration solves a knapsack problem to find the highest-value configuration at
the current prices, increases that configuration's count, and lowers the prices of the lengths it
covers. Runtime depends on the sequence capacity rather than the number of chunks.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

Configuration = tuple[int, ...]

_BANDS = 32


class PricingSchedule(NamedTuple):
    """Parameters for price initialization and decay.

    The initial per-token price of the longest length exceeds that of the shortest by ``tilt``.
    Covering a length's full demand multiplies its price by ``exp(-rate)``. Each iteration covers
    at most the fraction ``step`` of any length's demand.
    """

    tilt: float
    rate: float
    step: float


# Uniform per-token prices suit inputs with many short chunks; a tilt conserves them when scarce.
PRICING_SCHEDULES = (
    PricingSchedule(0, 0.001, 0.5),
    PricingSchedule(0.02, 0.001, 1),
    PricingSchedule(0.02, 0.05, 0.25),
)


def plan_sequences(
    demand: np.ndarray, tolerance: float = 1e-6
) -> Counter[Configuration]:
    """Return sequence counts per configuration, packing exactly ``demand[n]`` length-``n`` chunks.

    The capacity is the last index of ``demand``. Picks the best rounded solution across
    ``PRICING_SCHEDULES``, stopping early if one is within the relative ``tolerance`` of the lower
    bound given by the total token count.
    """
    capacity = len(demand) - 1
    lower_bound = -(-int(demand @ np.arange(capacity + 1)) // capacity)
    plans = []
    for schedule in PRICING_SCHEDULES:
        plans.append(round_solution(solve_fractional(demand, schedule), demand))
        if plans[-1].total() <= lower_bound * (1 + tolerance):
            break
    return min(plans, key=Counter.total)


def solve_fractional(
    demand: np.ndarray, schedule: PricingSchedule
) -> dict[Configuration, float]:
    """Return fractional configuration counts that cover ``demand`` exactly."""
    relative_sizes = np.linspace(0, 1, len(demand))
    prices = np.where(
        demand > 0, relative_sizes * (1 + schedule.tilt * relative_sizes), 0
    )
    remaining_demand = demand.astype(np.float64)
    fractional_counts = Counter()
    while prices.any():
        configuration = find_best_configuration(
            prices, np.ceil(remaining_demand).astype(np.int64)
        )
        lengths, multiplicities = np.unique(configuration, return_counts=True)
        step_limits = np.minimum(
            np.ceil(schedule.step * demand[lengths]), remaining_demand[lengths]
        )
        increment = (step_limits / multiplicities).min()
        fractional_counts[configuration] += increment
        remaining_demand[lengths] -= increment * multiplicities
        prices[lengths] *= np.exp(
            -schedule.rate * increment * multiplicities / demand[lengths]
        )
        prices[lengths[remaining_demand[lengths] < 1e-9 * demand[lengths]]] = 0
    return fractional_counts


def find_best_configuration(prices: np.ndarray, available: np.ndarray) -> Configuration:
    """Find a high-value configuration using at most ``available[n]`` chunks of length ``n``.

    Uses partial pricing so that thousands of calls finish in seconds. The length with the highest
    per-token price is selected first. A bounded knapsack, solved by dynamic programming, fills the
    remaining capacity using the length with the highest per-token price in each band of lengths,
    plus one filler chunk of any length.
    """
    capacity = len(prices) - 1
    band_width = -(-capacity // _BANDS)
    unit_prices = np.zeros((_BANDS, band_width))
    unit_prices.flat[:capacity] = prices[:0:-1] / np.arange(capacity, 0, -1)
    best_length = capacity - int(unit_prices.argmax())
    candidates = capacity - unit_prices.argmax(axis=1) - band_width * np.arange(_BANDS)
    free_space = capacity - best_length
    available = np.where(prices > 0, available, 0)
    available[best_length] -= 1

    # Binary splitting: bundles of 1, 2, 4, ... chunks reduce the bounded knapsack to a 0/1 one.
    best_values = np.zeros(free_space + 1)
    bundles = []
    for length in candidates[(candidates > 0) & (candidates <= free_space)].tolist():
        remaining = min(available[length], free_space // length)
        count = 1
        available[length] = 0
        while count := min(count, remaining):
            size = count * length
            values_with_bundle = best_values[:-size] + count * prices[length]
            bundles.append((length, count, values_with_bundle > best_values[size:]))
            np.maximum(best_values[size:], values_with_bundle, out=best_values[size:])
            remaining, count = remaining - count, 2 * count

    filler_prices = np.where(
        available[: free_space + 1] > 0, prices[: free_space + 1], -np.inf
    )
    filler_prices[0] = 0
    bundle_space = int((filler_prices[::-1] + best_values).argmax())
    selected_lengths = [best_length, free_space - bundle_space]
    for length, count, is_selected in reversed(bundles):
        if (
            bundle_space >= count * length
            and is_selected[bundle_space - count * length]
        ):
            selected_lengths += [length] * count
            bundle_space -= count * length
    return tuple(sorted(filter(None, selected_lengths), reverse=True))


def round_solution(
    fractional_counts: dict[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Round fractional counts down, then pack the remaining chunks using best-fit decreasing."""
    capacity = len(demand) - 1
    remaining_demand = demand.astype(np.int64)
    bins_by_free_space = [[] for _ in range(capacity)] + [[((), int(demand.sum()))]]
    for configuration, fractional_count in fractional_counts.items():
        if rounded_count := int(fractional_count):
            bins_by_free_space[capacity - sum(configuration)].append(
                (configuration, rounded_count)
            )
            np.subtract.at(remaining_demand, list(configuration), rounded_count)

    for length in np.flatnonzero(remaining_demand)[::-1].tolist():
        remaining = int(remaining_demand[length])
        while remaining:
            free_space = next(
                space
                for space in range(length, capacity + 1)
                if bins_by_free_space[space]
            )
            configuration, count = bins_by_free_space[free_space].pop()
            per_bin = min(free_space // length, remaining)
            bins_used = min(count, remaining // per_bin)
            bins_by_free_space[free_space - per_bin * length].append(
                (configuration + (length,) * per_bin, bins_used)
            )
            if count > bins_used:
                bins_by_free_space[free_space].append(
                    (configuration, count - bins_used)
                )
            remaining -= per_bin * bins_used

    plan = Counter()
    for bins in bins_by_free_space[:capacity]:
        for configuration, count in bins:
            plan[configuration] += count
    return plan
