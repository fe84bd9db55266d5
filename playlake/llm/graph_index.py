"""A hierarchical navigable small-world graph over the vectors of one shard.

Vectors are inserted in random order, many at once: a search of the graph so far finds
where they belong.  Each higher layer is the graph as it was at a sixteenth of the size
of the layer below, so a layer's members are the first points, and each layer is one flat
array of neighbours.  A search walks down greedily and then keeps a beam of the best vectors on
the lowest layer; many queries walk at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Links that a new vector makes; with those made to it later, it holds up to twice as many.
LINKS = 16
CANDIDATES = 48
#: Vectors inserted together, and those of the first, fully compared part.
TOGETHER = 512
#: How many times smaller each higher layer is.
THINNING = 16
#: Points whose neighbours a search looks at in one step; with 32 links each, 127 places at most.
STEPS = 3
#: Numbers gathered at a time, which bounds the memory that wide vectors take.
GATHERED = 1 << 20
NOBODY = -1


@dataclass(frozen=True)
class Graph:
    """``order`` holds the row of each point; ``layers`` the neighbours, from the lowest layer up."""

    order: np.ndarray
    layers: list[np.ndarray]


def on_sphere(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with one more dimension that keep the order of inner products.

    Against a query with 0 in the new dimension, the largest inner product is the nearest point.
    """
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    scaled = vectors / norms.max()
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
    return np.hstack([scaled, rest]).astype(np.float32)


def products(left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The inner product of ``left[i]`` and ``right[j]`` for each pair of places."""
    out = np.empty(len(i), np.float32)
    step = max(1, GATHERED // left.shape[1])
    for start in range(0, len(i), step):
        part = slice(start, start + step)
        np.einsum("ij,ij->i", left[i[part]], right[j[part]], out=out[part])
    return out


def best_first(found: np.ndarray, score: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best of each row, in order."""
    order = np.argsort(-score, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)


def spread(points: np.ndarray, found: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates, best first, those that lie in different directions.

    A candidate nearer to a kept one than to the row's own point can be reached through it.
    """
    rows, count = found.shape
    each = points[found]
    between = each @ each.transpose(0, 2, 1)
    kept = np.zeros((rows, count), bool)
    nearest_kept = np.full((rows, count), -np.inf, np.float32)
    for column in range(count):
        take = (score[:, column] > nearest_kept[:, column]) & (kept.sum(axis=1) < most)
        kept[take, column] = True
        nearest_kept[take] = np.maximum(nearest_kept[take], between[take, column])
    first = np.argsort(~kept, axis=1, kind="stable")[:, :most]
    return np.where(np.take_along_axis(kept, first, 1), np.take_along_axis(found, first, 1), NOBODY)


def link_back(points: np.ndarray, links: np.ndarray, source: np.ndarray, target: np.ndarray) -> None:
    """Add ``source`` to the neighbours of ``target``; where they are too many, keep spread ones."""
    room = links.shape[1]
    changed = np.unique(target)
    row, slot = np.nonzero(links[changed] != NOBODY)
    near = np.concatenate([links[changed][row, slot], source])
    row = np.concatenate([row, np.searchsorted(changed, target)])
    score = products(points, changed[row], points, near)
    order = np.lexsort((-score, row))
    row, near, score = row[order], near[order], score[order]
    slot = np.arange(len(row)) - np.searchsorted(row, row)
    fits = slot < 2 * room
    row, near, score, slot = row[fits], near[fits], score[fits], slot[fits]

    table = np.full((len(changed), 2 * room), NOBODY, np.int32)
    scores = np.full(table.shape, -np.inf, np.float32)
    table[row, slot], scores[row, slot] = near, score
    crowded = np.flatnonzero(table[:, room] != NOBODY)
    links[changed] = table[:, :room]
    for start in range(0, len(crowded), TOGETHER):
        some = crowded[start : start + TOGETHER]
        links[changed[some]] = spread(points, table[some], scores[some], room)


def insert(points: np.ndarray, links: np.ndarray, above: list[np.ndarray], start: int, end: int) -> None:
    """Link the points from ``start`` to ``end`` with those before them and with each other."""
    new = points[start:end]
    among = new @ new.T
    np.fill_diagonal(among, -np.inf)
    found = np.broadcast_to(np.arange(start, end), among.shape)
    found, score = best_first(found, among, CANDIDATES)
    if start:
        before, near = beam(points, links[:start], new, descend(points, above, new), CANDIDATES)
        found, score = np.hstack([found, before]), np.hstack([score, near])
        found, score = best_first(found, score, CANDIDATES)
    kept = spread(points, found, score, LINKS)
    links[start:end, : kept.shape[1]] = kept
    source, slot = np.nonzero(kept != NOBODY)
    link_back(points, links, source + start, kept[source, slot])


def build(vectors: np.ndarray) -> Graph:
    """The graph of a shard; vectors are finite and not zero."""
    size = len(vectors)
    order = np.random.default_rng(size).permutation(size)
    points = on_sphere(vectors[order])
    ends = [size]
    while ends[-1] > TOGETHER:
        ends.append(ends[-1] // THINNING)
    links = np.full((size, 2 * LINKS), NOBODY, np.int32)
    layers, start = [], 0
    for end in reversed(ends):
        while start < end:
            stop = min(end, start + TOGETHER, max(2 * start, TOGETHER))
            insert(points, links, layers[::-1], start, stop)
            start = stop
        layers.append(links[:end].copy())
    return Graph(order, layers[::-1])


def beam(
    points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The best points that a beam search finds for each query, in no order, and their scores.

    Unused places have the score minus infinity.
    """
    rows = np.arange(len(queries))
    found = np.full((len(queries), width), NOBODY, np.int32)
    score = np.full(found.shape, -np.inf, np.float32)
    waiting = np.zeros(found.shape, bool)
    # Where a point stood among those that a step reached, so that each counts once.
    seen = np.full((len(queries), len(links) + 1), -1, np.int8)
    seen[:, NOBODY] = 0
    found[:, 0], waiting[:, 0], seen[rows, entry] = entry, True, 0
    score[:, 0] = products(queries, rows, points, entry)
    steps = min(STEPS, width)
    places = np.arange(steps * links.shape[1], dtype=np.int8)
    active = rows
    while True:
        active = active[waiting[active].any(axis=1)]
        if not len(active):
            return found, score
        open_scores = np.where(waiting[active], score[active], -np.inf)
        best = np.argpartition(-open_scores, steps - 1, axis=1)[:, :steps]
        one = active[:, None]
        from_here = np.where(waiting[one, best], found[one, best], NOBODY)
        waiting[one, best] = False
        reached = np.where(from_here[:, :, None] == NOBODY, NOBODY, links[from_here])
        reached = reached.reshape(len(active), -1)
        row, slot = np.nonzero(seen[one, reached] == -1)
        point = reached[row, slot]
        seen[active[row], point] = places[slot]
        first = seen[active[row], point] == places[slot]
        row, slot, point = row[first], slot[first], point[first]
        near = np.full(reached.shape, -np.inf, np.float32)
        near[row, slot] = products(points, point, queries, active[row])
        scores = np.hstack([score[active], near])
        top = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        score[active] = np.take_along_axis(scores, top, 1)
        found[active] = np.take_along_axis(np.hstack([found[active], reached]), top, 1)
        waiting[active] = np.take_along_axis(np.hstack([waiting[active], near > -np.inf]), top, 1)


def descend(points: np.ndarray, above: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """For each query a near point of the lowest of the layers ``above``, or the first point."""
    at = np.zeros(len(queries), int)
    for links in reversed(above):
        found, score = beam(points, links, queries, at, 4)
        at = found[np.arange(len(queries)), score.argmax(axis=1)]
    return at


def search(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` points near each query, best first, padded with ``NOBODY``.

    ``points`` are the vectors in the graph's order, put on the sphere.
    """
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    flat = np.hstack([queries / norms, np.zeros((len(queries), 1))]).astype(np.float32)
    at = descend(points, layers[1:], flat)
    found, score = best_first(*beam(points, layers[0], flat, at, width), width)
    return np.where(score == -np.inf, NOBODY, found)
