"""Cover trees over unit vectors, and the walk over two of them that finds all
pairs within an angle.

A node covers its points within a radius, and radii halve from level to level.
Two nodes whose centres are further apart than both radii and the angle have no
pair in common. If they are nearer by as much, all their points pair up, so that
groups of near copies are settled at once. Only what lies between is opened.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WIDEST, NARROWEST = np.pi / 2, np.pi / 40
SLACK = 1e-6  # arc cosines near 0 are only this exact
OPENING = 5000  # pairs of vectors compared in the time it takes to open a pair of nodes


class Tree(NamedTuple):
    """Vectors in an order in which every node's points follow each other.
    Node ``k`` holds those from ``first`` to ``last``, its centre first; its
    children are the nodes from ``low`` to ``high``."""

    vectors: np.ndarray
    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray
    low: np.ndarray
    high: np.ndarray


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def covered(vectors: np.ndarray, radius: float) -> list[np.ndarray]:
    """The vectors dealt to centres, each with those within ``radius`` that no
    earlier centre has taken."""
    left, out = np.arange(len(vectors)), []
    while len(left):
        near = vectors[left] @ vectors[left[0]] >= np.cos(radius)
        near[0] = True
        out.append(left[near])
        left = left[~near]
    return out


def plant(vectors: np.ndarray) -> tuple[Tree, np.ndarray]:
    """A tree over unit vectors, and the order in which it holds them."""
    order = np.arange(len(vectors))
    nodes = [[0, len(order), np.pi, 0, 0]]
    level, radius = [0], WIDEST
    while level:
        below = []
        for k in level:
            first, last = nodes[k][:2]
            own = order[first:last]
            nodes[k][2] = float(angles(vectors[own], vectors[own[:1]]).max()) if last - first > 1 else 0.0
            if last - first == 1 or radius < NARROWEST:
                continue
            groups = covered(vectors[own], radius)
            order[first:last] = own[np.concatenate(groups)]
            nodes[k][3] = len(nodes)
            for group in groups:
                below.append(len(nodes))
                nodes.append([first, first + len(group), 0.0, 0, 0])
                first += len(group)
            nodes[k][4] = len(nodes)
        level, radius = below, radius / 2
    first, last, radii, low, high = (np.array(x) for x in zip(*nodes))
    return Tree(vectors[order], first, last, radii, low, high), order


def merged(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, the smallest point that each point hangs together with, after
    the links ``a`` - ``b`` have been added."""
    while len(a):
        x, y = group[a], group[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group[group] != group).any():
            group = group[group]
    return group


def walk(one: Tree, two: Tree, weights: tuple[np.ndarray, np.ndarray], cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a vector of ``one`` and a vector of ``two`` of at least
    ``cosine``. Returns how many partners each vector has, those of ``one``
    first, and the smallest vector that it hangs together with. A vector counts
    as often as its weight says. If both are the same tree, a vector is its own
    partner too."""
    same, angle, shift = one is two, np.arccos(cosine), 0 if one is two else len(one.vectors)
    sums = [np.append(0, np.cumsum(w)) for w in weights]
    steps = np.zeros(shift + len(two.vectors) + 1, np.int64)
    group, solid = np.arange(shift + len(two.vectors)), set()

    def whole(node_a: int, node_b: int) -> None:
        """All points of both nodes pair up."""
        nonlocal group
        spans = [(one.first[node_a], one.last[node_a], 0), (two.first[node_b], two.last[node_b], shift)]
        heavy = [s[b] - s[a] for s, (a, b, _) in zip(sums, spans)]
        for (a, b, move), other in zip(spans, (heavy[1], heavy[0])):
            steps[a + move] += other
            steps[b + move] -= other
            if same and node_a == node_b:
                break
        new = [np.arange(a + move, b + move) for a, b, move in spans if (a, b, move) not in solid]
        solid.update(spans)
        centres = [a + move for a, _, move in spans]
        ends = np.concatenate([np.array(centres[1:]), *new])
        group = merged(group, ends, np.full(len(ends), centres[0]))

    def single(node_a: int, node_b: int) -> None:
        """All points of both nodes compared."""
        nonlocal group
        spans = [(one.first[node_a], one.last[node_a]), (two.first[node_b], two.last[node_b])]
        (a, b), (c, d) = spans
        linked = one.vectors[a:b] @ two.vectors[c:d].T >= cosine
        steps_of(a, linked @ weights[1][c:d])
        if not (same and node_a == node_b):
            steps_of(c + shift, weights[0][a:b] @ linked)
        x, y = np.nonzero(linked)
        group = merged(group, x + a, y + c + shift)

    def steps_of(first: int, counts: np.ndarray) -> None:
        steps[first : first + len(counts)] += counts
        steps[first + 1 : first + len(counts) + 1] -= counts

    def inside(tree: Tree, node: int) -> np.ndarray:
        return np.arange(tree.low[node], tree.high[node]) if tree.high[node] else np.array([node])

    open_pairs = [(0, 0)]
    while open_pairs:
        node_a, node_b = open_pairs.pop()
        if not one.high[node_a] and not two.high[node_b]:
            single(node_a, node_b)
            continue
        a, b = inside(one, node_a), inside(two, node_b)
        between = angles(one.vectors[one.first[a]], two.vectors[two.first[b]])
        reach = one.radius[a][:, None] + two.radius[b]
        if same and node_a == node_b:
            np.fill_diagonal(between, 0)
            between[np.tril_indices(len(a), -1)] = np.inf
        # A node's own points may be two radii apart.
        near, certain = between <= reach + angle + SLACK, between + reach <= angle - SLACK
        sizes = (one.last[node_a] - one.first[node_a]) * (two.last[node_b] - two.first[node_b])
        if near.sum() * OPENING > sizes:
            single(node_a, node_b)
            continue
        for i, j in zip(*np.nonzero(near)):
            if certain[i, j]:
                whole(a[i], b[j])
            else:
                open_pairs.append((a[i], b[j]))
    return np.cumsum(steps)[:-1], group
