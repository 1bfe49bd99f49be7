"""Brute-force reference implementations of the operators that SQL cannot express."""

import math
import os
from collections.abc import Iterable
from decimal import Decimal
from fractions import Fraction
from statistics import mean, pvariance


def percentile_neighbours(
    values: list[Decimal], percentile: int
) -> tuple[Decimal, Decimal]:
    rank = Fraction((len(values) - 1) * percentile, 100)
    return sorted(values)[math.floor(rank)], sorted(values)[math.ceil(rank)]


def within_one_edit(first: str, second: str) -> bool:
    prefix_length = len(os.path.commonprefix([first, second]))
    first = first[prefix_length:]
    second = second[prefix_length:]
    return first[1:] == second[1:] or first[1:] == second or first == second[1:]


def lowest_connected(
    edges: list[tuple[int, int]], isolated_nodes: Iterable[int] = ()
) -> dict[int, int]:
    """Map each node to the minimum node ID in its connected component."""
    labels = {node: node for nodes in (*edges, isolated_nodes) for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def sigma_clip(values: list[Decimal]) -> tuple[list[Decimal], int]:
    """Return the inliers after three-sigma clipping and how many iterations removed outliers."""
    iterations = 0
    while True:
        exact_values = [Fraction(value) for value in values]
        mean_value, variance = mean(exact_values), pvariance(exact_values)
        inliers = [
            value
            for value in values
            if (Fraction(value) - mean_value) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(values):
            return inliers, iterations
        values, iterations = inliers, iterations + 1
