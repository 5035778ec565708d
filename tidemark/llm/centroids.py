"""Subtree sums by centroid decomposition, for many trees at once.

The centroid of a component is the deepest node that has more than half of the component's weight in its subtree. Its sum
within the component is added to every node from there up to the component's top. Without the centroid, the component
falls into parts of at most half the weight each, which are worked in the same way. So long chains take no more steps than
bushy trees do.
"""

from __future__ import annotations

import numpy as np


def tops(parent: np.ndarray) -> np.ndarray:
    """The top of each node's component; parent is negative at a top."""
    at = np.where(parent < 0, np.arange(len(parent)), parent)
    while not np.array_equal(above := at[at], at):
        at = above
    return at


def subtree_sums(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of each column of values over the subtree of each node.

    parent holds each node's parent, or -1. weight holds sums over subtrees too, of positive numbers, and steers the
    decomposition alone.
    """
    parent, weight = parent.copy(), weight.copy()
    sums = np.zeros_like(values)
    open_nodes, top = np.arange(len(parent)), tops(parent)
    while len(open_nodes):
        heavy = open_nodes[2 * weight[open_nodes] > weight[top[open_nodes]]]
        heavy = heavy[np.lexsort((weight[heavy], top[heavy]))]
        centroid = heavy[np.diff(top[heavy], prepend=-1) != 0]
        of_component = np.full(len(parent), -1)
        of_component[top[centroid]] = centroid
        own = of_component[top[open_nodes]]

        above = parent.copy()
        is_centroid = np.zeros(len(parent), bool)
        is_centroid[centroid] = True
        parent[is_centroid] = -1
        parent[(above >= 0) & is_centroid[above]] = -1
        top = tops(parent)
        below = (open_nodes == own) | (above[top[open_nodes]] == own)
        total = np.zeros_like(values)
        np.add.at(total, own[below], values[open_nodes[below]])

        at, source = centroid, centroid
        while len(at):
            sums[at] += total[source]
            weight[at] -= np.where(at == source, 0, weight[source])
            at, source = above[at], source[above[at] >= 0]
            at = at[at >= 0]
        open_nodes = open_nodes[~is_centroid[open_nodes]]
    return sums
