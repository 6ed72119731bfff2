"""Brute-force reference implementations of computations that can't be expressed in SQL."""

from collections import defaultdict
from fractions import Fraction
from itertools import count

import numpy as np


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_by_node = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in component_by_node:
                component_by_node[node] = start
                frontier.extend(neighbours[node])
    return component_by_node


def compute_clipping_passes(values):
    """Map each outlier to the pass of iterative three-sigma clipping that removes it."""
    pass_by_outlier = {}
    for pass_number in count(1):
        remaining = [value for value in values if value not in pass_by_outlier]
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        outliers = {value for value in remaining if (value - mean) ** 2 > 9 * variance}
        if not outliers:
            return pass_by_outlier
        pass_by_outlier |= dict.fromkeys(outliers, pass_number)


def area_under_roc(scores, labels):
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly (ties count half)."""
    scores = np.array(scores, float)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2
