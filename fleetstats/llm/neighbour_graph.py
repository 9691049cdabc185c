"""A hierarchical navigable small-world graph over vectors, held in flat arrays.

Nodes are numbered so that every layer is a prefix of the one below it. A layer
is then one array of links, a row of node numbers per node, with -1 where a row
has room left. Searches and insertions run over many vectors at once.

The graph compares vectors by inner product. ``lifted`` adds one component that
gives all vectors the same length, so that the largest inner product is also the
smallest distance, which such a graph needs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Nodes of a layer that are linked by comparing all of them; later ones find their neighbours by searching the graph.
COMPARED = 8192
LAYER_RATIO = 16
TOP_LAYER = 256
# Memory for the marks of visited nodes, which bounds how many searches run at once.
MARK_BYTES = 16 << 20


def lifted(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` scaled to a length of at most 1, with a last component that makes each exactly 1 long."""
    wide = vectors.astype("f8")
    wide /= max(np.abs(wide).max(initial=0), np.finfo("f8").tiny)
    squares = np.einsum("ij,ij->i", wide, wide)
    longest = max(squares.max(initial=0), np.finfo("f8").tiny)
    rest = np.sqrt(np.maximum(0, 1 - squares / longest))
    return np.column_stack([wide / np.sqrt(longest), rest]).astype("f4")


def level_queries(vectors: np.ndarray) -> np.ndarray:
    """Query vectors of length 1 that fit a graph of ``lifted`` ones."""
    wide = vectors.astype("f8")
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    wide /= np.linalg.norm(wide, axis=1, keepdims=True)
    return np.column_stack([wide, np.zeros(len(wide))]).astype("f4")


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each row, highest first."""
    k = min(k, scores.shape[1])
    found = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    order = np.argsort(-np.take_along_axis(scores, found, 1), axis=1, kind="stable")
    return np.take_along_axis(found, order, 1)


def _pick(order: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    return [np.take_along_axis(a, order, 1) for a in arrays]


def _walk(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """The beams of a few searches that start at the nodes ``entry`` and follow ``step`` nodes of each at a time."""
    count = len(queries)
    # For every search and node: 0 until the node is met, then its place among the links of that step.
    marks = np.zeros((count, len(links)), "i2")
    nodes = np.full((count, beam), -1, "i4")
    scores = np.full((count, beam), -np.inf, "f4")
    closed = np.ones((count, beam), bool)
    width = entry.shape[1]
    nodes[:, :width] = entry
    scores[:, :width] = np.where(entry >= 0, np.einsum("bkd,bd->bk", vectors[entry], queries), -np.inf)
    closed[:, :width] = entry < 0
    at, k = np.nonzero(entry >= 0)
    marks[at, entry[at, k]] = -1
    active = np.arange(count)
    while True:
        ahead = np.argsort(closed[active], axis=1, kind="stable")[:, :step]
        is_open = ~np.take_along_axis(closed[active], ahead, 1)
        going = is_open[:, 0]
        active, ahead, is_open = active[going], ahead[going], is_open[going]
        if not len(active):
            return nodes, scores
        closed[active[:, None], ahead] = True
        near = np.where(is_open[:, :, None], links[nodes[active[:, None], ahead]], -1).reshape(len(active), -1)
        row, place = np.nonzero(near >= 0)
        node, owner = near[row, place], active[row]
        fresh = np.nonzero(marks[owner, node] == 0)[0]
        marks[owner[fresh], node[fresh]] = place[fresh] + 1
        # A node that several links of this step lead to keeps the place written last.
        fresh = fresh[marks[owner[fresh], node[fresh]] == place[fresh] + 1]
        row, place, node, owner = row[fresh], place[fresh], node[fresh], owner[fresh]
        met = np.full(near.shape, -np.inf, "f4")
        met[row, place] = np.einsum("ij,ij->i", vectors[node], queries[owner])
        all_scores = np.concatenate([scores[active], met], axis=1)
        order = _best(all_scores, beam)
        nodes[active], scores[active], closed[active] = _pick(
            order,
            np.concatenate([nodes[active], near], axis=1),
            all_scores,
            np.concatenate([closed[active], met == -np.inf], axis=1),
        )


def _search_layer(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int, step: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best nodes found for each query in one layer, best first, and their scores (-inf where none)."""
    block = max(32, MARK_BYTES // (2 * len(links)))
    found = [
        _walk(vectors, links, queries[b : b + block], entry[b : b + block], beam, step) for b in range(0, len(queries), block)
    ]
    nodes, scores = (np.concatenate(parts) for parts in zip(*found, strict=True))
    return np.where(scores > -np.inf, nodes, -1), scores


def _enter(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where searches of a layer start: the best nodes found by descending through the ``layers`` above, lowest first."""
    entry = np.zeros((len(queries), 1), "i4")
    for links in reversed(layers):
        entry = _search_layer(vectors, links, queries, entry, 8, 2)[0][:, :4]
    return entry


def _spread(vectors: np.ndarray, nodes: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` links per row out of ``nodes``, given best first.

    Nodes closer to their row's own node than to any link chosen before come first, so
    that links lead in different directions; the closest others fill the rest.
    """
    found_nodes, found_scores = np.full((len(nodes), most), -1, "i4"), np.full((len(nodes), most), -np.inf, "f4")
    for b in range(0, len(nodes), 1024):
        some, own = nodes[b : b + 1024], scores[b : b + 1024]
        among = vectors[some]
        among = among @ among.transpose(0, 2, 1)
        left, rank = own > -np.inf, np.where(own > -np.inf, 1, 2)
        for k in range(some.shape[1]):
            taken = left[:, k].copy()
            rank[taken, k] = 0
            left &= ~(taken[:, None] & (among[:, k] > own))
        order = np.argsort(rank, axis=1, kind="stable")[:, :most]
        some, own = _pick(order, some, own)
        found_nodes[b : b + 1024, : some.shape[1]] = np.where(own > -np.inf, some, -1)
        found_scores[b : b + 1024, : some.shape[1]] = own
    return found_nodes, found_scores


def _link_back(links: np.ndarray, scores: np.ndarray, first: int, chosen: np.ndarray, chosen_scores: np.ndarray) -> None:
    """Adds to every chosen node a link back to the node that chose it, numbered from ``first``.

    A full row keeps its own half of links and the closest of the others.
    """
    width = links.shape[1]
    row, k = np.nonzero(chosen >= 0)
    to, score, source = chosen[row, k], chosen_scores[row, k], (row + first).astype("i4")
    new = ~(links[to] == source[:, None]).any(axis=1)
    to, score, source = to[new], score[new], source[new]
    order = np.lexsort((-score, to))
    to, score, source = to[order], score[order], source[order]
    targets, start, sizes = np.unique(to, return_index=True, return_counts=True)
    place = np.arange(len(to)) - np.repeat(start, sizes)
    kept = place < width
    at = np.repeat(np.arange(len(targets)), sizes)[kept]
    more, more_scores = np.full((len(targets), width), -1, "i4"), np.full((len(targets), width), -np.inf, "f4")
    more[at, place[kept]], more_scores[at, place[kept]] = source[kept], score[kept]
    half = width // 2
    rest = np.concatenate([scores[targets, half:], more_scores], axis=1)
    order = _best(rest, half + (links[targets, :half] < 0).sum(axis=1).max(initial=0))
    # Own links, then the closest of all others; gaps are closed before the row is cut.
    row_nodes = np.concatenate([links[targets, :half], *_pick(order, np.concatenate([links[targets, half:], more], axis=1))], axis=1)
    row_scores = np.concatenate([scores[targets, :half], *_pick(order, rest)], axis=1)
    order = np.argsort(row_scores == -np.inf, axis=1, kind="stable")[:, :width]
    row_nodes, row_scores = _pick(order, row_nodes, row_scores)
    links[targets, : order.shape[1]], scores[targets, : order.shape[1]] = row_nodes, row_scores


def _nearest_of_all(vectors: np.ndarray, beam: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each node after comparing it with every other one."""
    found = []
    for b in range(0, len(vectors), 1024):
        scores = vectors[b : b + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(b, b + len(scores))] = -np.inf
        order = _best(scores, beam)
        found.append(_spread(vectors, order.astype("i4"), *_pick(order, scores), most))
    nodes, scores = (np.concatenate(parts) for parts in zip(*found, strict=True))
    return nodes, scores


@dataclass
class Graph:
    """``layers`` of links over ``vectors``, lowest and largest first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = 24, beam: int = 48) -> Graph:
        """The graph of ``vectors`` of equal length, at least one, in random order; nodes choose ``links`` links each."""
        sizes = [len(vectors)]
        while sizes[-1] > TOP_LAYER:
            sizes.append(-(-sizes[-1] // LAYER_RATIO))
        layers: list[np.ndarray] = []
        upper: tuple[np.ndarray, np.ndarray] | None = None
        for size in reversed(sizes):
            nodes, scores = np.full((size, 2 * links), -1, "i4"), np.full((size, 2 * links), -np.inf, "f4")
            at = min(size, COMPARED)
            if upper is not None and len(upper[0]) > at:
                at = len(upper[0])
                nodes[:at], scores[:at] = upper
            else:
                chosen = _nearest_of_all(vectors[:at], beam, links)
                nodes[:at, :links], scores[:at, :links] = chosen
                _link_back(nodes, scores, 0, *chosen)
            while at < size:
                end = min(size, at + COMPARED // 2)
                new = vectors[at:end]
                old_nodes, old_scores = _search_layer(vectors, nodes[:at], new, _enter(vectors, layers, new), beam)
                own = new @ new.T
                np.fill_diagonal(own, -np.inf)
                order = _best(own, beam // 2)
                both = np.concatenate([old_scores, *_pick(order, own)], axis=1)
                both_nodes = np.concatenate([old_nodes, (order + at).astype("i4")], axis=1)
                chosen = _spread(vectors, *_pick(_best(both, beam), both_nodes, both), links)
                nodes[at:end, :links], scores[at:end, :links] = chosen
                _link_back(nodes, scores, at, *chosen)
                at = end
            layers.insert(0, nodes)
            upper = nodes, scores
        return cls(vectors, layers)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """For each query, the ``beam`` best nodes found, best first; -1 where there are fewer."""
        entry = _enter(self.vectors, self.layers[1:], queries)
        return _search_layer(self.vectors, self.layers[0], queries, entry, beam)[0]
