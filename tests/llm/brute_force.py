"""Brute-force reference implementations shared by several tests."""

from collections.abc import Sequence

import numpy as np


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def connected_component_labels(ids: Sequence[int], adjacency: np.ndarray) -> list[int]:
    """Label connected components by propagating the minimum ID over an adjacency matrix until convergence."""
    labels = np.array(ids)
    while not np.array_equal(
        labels,
        next_labels := np.minimum(
            labels, np.where(adjacency, labels, labels.max()).min(axis=1)
        ),
    ):
        labels = next_labels
    return labels.tolist()


def edit_distance_with_transpositions(source: str, target: str) -> int:
    """Like :func:`edit_distance`, but transposing two adjacent, otherwise unedited characters counts as one edit."""
    distances = [
        [i + j for j in range(len(target) + 1)] for i in range(len(source) + 1)
    ]
    for i, source_char in enumerate(source, 1):
        for j, target_char in enumerate(target, 1):
            costs = [
                distances[i - 1][j],
                distances[i][j - 1],
                distances[i - 1][j - 1] - (source_char == target_char),
            ]
            if min(i, j) > 1 and (source[i - 2], source_char) == (
                target_char,
                target[j - 2],
            ):
                costs.append(distances[i - 2][j - 2])
            distances[i][j] = 1 + min(costs)
    return distances[-1][-1]
