"""Longest common extensions in a sequence of numbers, from its suffix tree."""

from __future__ import annotations

import numpy as np


def suffix_leaves(values: list[int]) -> tuple[list[int], list[int]]:
    """Suffixes in order, and how much each has in common with the next one.

    ``values`` are numbers from 0 on; the last one must occur nowhere else.
    The tree is built from left to right in linear time (Ukkonen's way): a
    place in it marks the longest suffix that occurred before, and links lead
    from each inner node to the node of the same text without its first value.
    An Euler tour then visits the leaves in order; the least depth on the way
    from one to the next is that of their lowest common ancestor.
    """
    n, width = len(values), max(values) + 1
    start, end, link = [0], [0], [0]
    child: dict[int, int] = {}
    node = edge = depth = waiting = 0
    for i, value in enumerate(values):
        waiting += 1
        inner = 0
        while waiting:
            if not depth:
                edge = i
            key = node * width + values[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                if inner:
                    link[inner] = node
                    inner = 0
            else:
                first = start[below]
                length = end[below] - first
                if depth >= length:
                    node, edge, depth = below, edge + length, depth - length
                    continue
                if values[first + depth] == value:
                    depth += 1
                    if inner:
                        link[inner] = node
                    break
                split = len(start)
                start += [first, i]
                end += [first + depth, n]
                link += [0, 0]
                child[key] = split
                child[split * width + value] = split + 1
                start[below] = first + depth
                child[split * width + values[first + depth]] = below
                if inner:
                    link[inner] = split
                inner = split
            waiting -= 1
            if node:
                node = link[node]
            elif depth:
                depth -= 1
                edge = i - waiting + 1

    keys = np.fromiter(child.keys(), dtype=np.int64, count=len(child))
    below = np.fromiter(child.values(), dtype=np.int64, count=len(child))
    above = keys // width
    order = np.lexsort((-(keys % width), above))
    cuts = np.searchsorted(above[order], np.arange(len(start) + 1)).tolist()
    below = below[order].tolist()
    leaves, common, low = [], [], 0
    open_nodes, depths = [0], [0]
    while open_nodes:
        node, depth = open_nodes.pop(), depths.pop()
        if depth < low:
            low = depth
        if node and end[node] == n:
            if leaves:
                common.append(low)
            leaves.append(start[node] - depth)
            low = n
            continue
        depth += end[node] - start[node]
        own = below[cuts[node] : cuts[node + 1]]
        open_nodes += own
        depths += [depth] * len(own)
    return leaves, common


class Extensions:
    """How far equal values go on from any two places of a sequence, in constant time."""

    def __init__(self, values: list[int]):
        leaves, common = suffix_leaves(values)
        self.rank = np.empty(len(values), dtype=np.int64)
        self.rank[leaves] = np.arange(len(values))
        self.least = [np.array(common, dtype=np.int32)]
        while 2 << len(self.least) - 1 <= len(common):
            last, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the longest common prefixes of the suffixes at ``a`` and ``b``, which must differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out
