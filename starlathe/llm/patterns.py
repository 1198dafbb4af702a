"""Plan sequence packing from a length histogram alone, so the cost is independent of corpus size.

A pattern is a combination of lengths packed into one sequence. Patterns of up to three lengths that fill a sequence
exactly are enumerated, and non-negative least squares fits their repeat counts to the histogram. The counts are
rounded, and the remaining pieces are packed by best fit. See Krell, Kosec, Perez and Fitzgibbon, "Efficient
sequence packing without cross-contamination" (2021).
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Pattern = tuple[int, ...]
# Runs of (length, piece count), in the order they appear in a sequence.
Layout = tuple[tuple[int, int], ...]

_MAX_SWEEPS = 12
_CONVERGENCE_TOLERANCE = 0.05


def plan_sequences(histogram: np.ndarray) -> list[tuple[Layout, int]]:
    """Return (layout, sequence count) pairs that pack exactly ``histogram[n]`` pieces of each length ``n``.

    The histogram's last index is the sequence capacity.
    """
    fitted_plan, remaining = round_pattern_counts(
        fit_pattern_counts(histogram), histogram
    )
    return fitted_plan + pack_best_fit(remaining)


def fit_pattern_counts(histogram: np.ndarray) -> dict[Pattern, float]:
    """Fit non-negative pattern counts that minimize the squared token surplus or deficit per length.

    There are about ``capacity ** 2 / 12`` patterns, so the solver uses coordinate descent, which keeps the solution
    sparse and needs no matrix. For each longest length, a sweep updates the pattern with the steepest gradient; it
    then refines the active patterns. Patterns with fewer than three lengths are padded with length 0.
    """
    capacity = len(histogram) - 1
    weight = (np.arange(capacity + 1) / capacity) ** 2
    # Half of each length's contribution to a pattern's negative gradient. Patterns with an absent length are never used.
    neg_gradient = np.where(histogram > 0, weight * histogram, -np.inf)
    neg_gradient[0] = 0.0
    pattern_counts: dict[Pattern, float] = {}

    def update_count(pattern: Pattern) -> float:
        curvature = sum(weight[length] * pattern.count(length) for length in pattern)
        old_count = pattern_counts.pop(pattern, 0.0)
        new_count = max(
            0.0, old_count + sum(neg_gradient[length] for length in pattern) / curvature
        )
        for length in pattern:
            neg_gradient[length] -= weight[length] * (new_count - old_count)
        if new_count:
            pattern_counts[pattern] = new_count
        return abs(new_count - old_count)

    def find_steepest(longest: int) -> Pattern:
        free_space = capacity - longest
        middle_lengths = np.arange((free_space + 1) // 2, min(longest, free_space) + 1)
        middle = int(
            middle_lengths[
                np.argmax(
                    neg_gradient[middle_lengths]
                    + neg_gradient[free_space - middle_lengths]
                )
            ]
        )
        return longest, middle, free_space - middle

    longest_lengths = [
        length
        for length in np.flatnonzero(histogram)[::-1].tolist()
        if 3 * length >= capacity
    ]
    for _ in range(_MAX_SWEEPS):
        deltas = [
            update_count(find_steepest(longest)) for longest in longest_lengths
        ] + [update_count(pattern) for pattern in list(pattern_counts)]
        if max(deltas, default=0.0) < _CONVERGENCE_TOLERANCE:
            break
    return pattern_counts


def round_pattern_counts(
    pattern_counts: dict[Pattern, float], histogram: np.ndarray
) -> tuple[list[tuple[Layout, int]], np.ndarray]:
    """Round the counts without exceeding the available pieces. Return the plan and a histogram of remaining pieces."""
    plan, remaining = [], histogram.copy()
    for pattern in sorted(pattern_counts, key=pattern_counts.get, reverse=True):
        layout = tuple(Counter(length for length in pattern if length).items())
        if num_sequences := min(
            round(pattern_counts[pattern]),
            *(int(remaining[length]) // count for length, count in layout),
        ):
            plan.append((layout, num_sequences))
            for length, count in layout:
                remaining[length] -= num_sequences * count
    return plan, remaining


def pack_best_fit(histogram: np.ndarray) -> list[tuple[Layout, int]]:
    """Pack pieces using best-fit decreasing. Sequences with the same layout are processed as a group."""
    capacity = len(histogram) - 1
    groups: list[tuple[int, Layout, int]] = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, layout, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*layout, (length, per_sequence)),
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                insort(groups, (free_space, layout, num_sequences - num_filled))
            remaining -= num_filled * per_sequence
    return [(layout, num_sequences) for _, layout, num_sequences in groups if layout]
