"""Bin packing of a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits into one sequence. The LP chooses how often to use each one to meet
the demand for every length with the fewest sequences. Its size depends on the capacity, not on the corpus.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np

type Configuration = tuple[int, ...]

_PRICING_ROUNDS = 40
_UPDATES_PER_PRICING = 60
_LEARNING_RATE = 0.003
# No configurations are added in the final pricing rounds, so that the usage counts can converge.
_BURN_IN_ROUNDS = 5
# Fractions of a length's demand: the total allocated to new configurations, and the threshold for pruning one.
_ENTERING_SHARE, _LEAVING_SHARE = 0.5, 1e-4
_ROUNDING_SCALES = (1.0, 0.99, 0.95, 0.9, 0.8)


@dataclass(frozen=True)
class FractionalPacking:
    """Fractional usage count of each configuration, and a lower bound on the number of sequences in any packing."""

    uses: dict[Configuration, float]
    lower_bound: float


def plan_sequences(demand: np.ndarray) -> dict[Configuration, int]:
    """Return sequence counts per configuration that pack exactly ``demand[n]`` items of each length ``n``.

    The capacity is ``len(demand) - 1``.
    """
    return (
        round_packing(solve_lp_relaxation(demand).uses, demand) if demand.any() else {}
    )


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[Configuration]]:
    """Solve the unbounded knapsack problem, returning the best total price and its lengths for every capacity."""
    values, solutions = np.zeros(len(prices)), [()]
    for capacity in range(1, len(prices)):
        candidates = prices[capacity:0:-1] + values[:capacity]
        rest = int(candidates.argmax())
        values[capacity] = candidates[rest]
        solutions.append(
            (capacity - rest, *solutions[rest])
            if prices[capacity - rest] > 0
            else solutions[rest]
        )
    return values, solutions


def solve_lp_relaxation(demand: np.ndarray) -> FractionalPacking:
    """Approximately solve the LP relaxation using multiplicative weights and column generation.

    Each length has a weight that increases while the length is under-covered and decreases while it is over-covered.
    A configuration's usage is multiplied by the total price of its items, so it grows if that price exceeds 1 (the
    cost of a sequence) and decays otherwise. Knapsack pricing then finds the highest-priced configuration containing
    each length, and adds those priced above 1.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand).tolist()
    weights = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    # Superlinear prices favour filling the space with a few long items, which diversifies the initial configurations.
    _, fillers = solve_knapsack(weights**1.01)
    single = {
        _to_configuration(length, *fillers[capacity - length]) for length in lengths
    }
    repeated = {
        _to_configuration(*[length] * (capacity // length), *fillers[capacity % length])
        for length in lengths
    }
    usage = _allocate_supply(single | repeated, demand)
    lower_bound = float(weights @ demand)
    for pricing_round in range(_PRICING_ROUNDS):
        usage, weights, prices = _update_weights(usage, weights, demand)
        values, solutions = solve_knapsack(prices)
        lower_bound = max(lower_bound, prices @ demand / values[capacity])
        if pricing_round < _PRICING_ROUNDS - _BURN_IN_ROUNDS:
            improving_lengths = [
                length
                for length in lengths
                if prices[length] + values[capacity - length] > 1
            ]
            new_configs = {
                _to_configuration(length, *solutions[capacity - length])
                for length in improving_lengths
            }
            for config, amount in _allocate_supply(
                new_configs, _ENTERING_SHARE * demand
            ).items():
                usage[config] = usage.get(config, 0) + amount
    return FractionalPacking(usage, lower_bound)


def _to_configuration(*lengths: int) -> Configuration:
    return tuple(sorted(lengths, reverse=True))


def _flatten_configurations(
    configs: Iterable[Configuration],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configuration index and length of every item as parallel arrays."""
    configs = list(configs)
    sizes = list(map(len, configs))
    return np.repeat(np.arange(len(sizes)), sizes), np.fromiter(
        chain.from_iterable(configs), np.int64
    )


def _allocate_supply(
    configs: set[Configuration], supply: np.ndarray
) -> dict[Configuration, float]:
    """Return a usage count for each configuration such that together they do not exceed the supply."""
    quotas = (
        supply
        / np.maximum(
            np.bincount(_flatten_configurations(configs)[1], minlength=len(supply)), 1
        )
    ).tolist()
    return {
        config: min(quotas[length] for length in config) for config in sorted(configs)
    }


def _update_weights(
    usage: dict, weights: np.ndarray, demand: np.ndarray
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Run one round of multiplicative updates and return the pruned usage counts, weights and final prices."""
    config_indices, lengths = _flatten_configurations(usage)
    amounts = np.fromiter(usage.values(), float)
    for _ in range(_UPDATES_PER_PRICING):
        coverage = np.maximum(
            np.bincount(lengths, amounts[config_indices], len(demand)), 1e-200
        )
        demand_ratio = demand / coverage
        prices = weights * demand_ratio
        amounts *= np.bincount(config_indices, prices[lengths])
        weights = np.clip(
            weights * np.clip(demand_ratio, 0.5, 2) ** _LEARNING_RATE, 1e-6, 1
        )
    shares = np.bincount(
        config_indices, amounts[config_indices] / np.minimum(coverage, demand)[lengths]
    )
    return (
        dict(compress(zip(usage, amounts.tolist()), shares > _LEAVING_SHARE)),
        weights,
        prices,
    )


def round_packing(
    usage: dict[Configuration, float], demand: np.ndarray
) -> dict[Configuration, int]:
    """Round a fractional packing to integer sequence counts that meet the demand exactly.

    Usage counts are rounded down and the remaining items are packed with best-fit decreasing. A larger remainder tends
    to pack more tightly, so slightly scaled-down counts are also tried. Returns the plan with the fewest sequences.
    """
    plans = []
    for scale in _ROUNDING_SCALES:
        remaining, plan = demand.copy(), {}
        for config in sorted(
            (c for c in usage if scale * usage[c] >= 1), key=lambda c: (-sum(c), c)
        ):
            if count := min(
                int(scale * usage[config]),
                *(int(remaining[n]) // config.count(n) for n in set(config)),
            ):
                plan[config] = count
                np.subtract.at(remaining, list(config), count)
        plans.append(_pack_best_fit(plan, remaining))
    return min(plans, key=lambda plan: sum(plan.values()))


def _pack_best_fit(
    plan: dict[Configuration, int], remaining: np.ndarray
) -> dict[Configuration, int]:
    capacity = len(remaining) - 1
    bins_by_slack = defaultdict(Counter)

    def add_bins(config: Configuration, n_sequences: int) -> None:
        if config and n_sequences:
            bins_by_slack[capacity - sum(config)][config] += n_sequences

    for config, n_sequences in plan.items():
        add_bins(config, n_sequences)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_items = int(remaining[length])
        while n_items:
            slack = min(
                (
                    slack
                    for slack, bins in bins_by_slack.items()
                    if slack >= length and bins
                ),
                default=capacity,
            )
            config, n_open = (
                bins_by_slack[slack].popitem() if slack < capacity else ((), n_items)
            )
            items_per_bin = min(slack // length, n_items)
            n_filled = min(n_open, n_items // items_per_bin)
            add_bins(_to_configuration(*config, *[length] * items_per_bin), n_filled)
            add_bins(config, n_open - n_filled)
            n_items -= n_filled * items_per_bin
    return {
        config: n_sequences
        for bins in bins_by_slack.values()
        for config, n_sequences in bins.items()
    }
