"""Grow the trees of many forests at once, for feature sets that differ in one feature.

A step of forward selection asks for one forest per candidate: on the selected features and that
candidate. Their trees have the same bootstrap draws and the same random choices, so they agree
wherever the candidate isn't the best split. Each tree is therefore grown once for all candidates; a candidate gets
nodes of its own only below a node that it splits. The result is the same as growing every forest by itself.

All nodes of a level are split together from class histograms over binned features. Random
choices are hashes of the tree, the row and the way to a node, so they don't depend on how rows
are stored or which candidates are scored together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
MIN_LEAF = 5
MAX_DEPTH = 30
ONE = 1 << 20          # a leaf's chance of class 1 is a whole number of parts of this size
_SECOND = float(1 << 26)  # counts of class 1 are added in units of this, those of class 0 in ones
_CELLS = 1 << 18       # values looked at together when candidates are compared

# chances of 0, 1, 2... draws of a row when as many rows are drawn as there are
_DRAWS = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))


def scatter(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def bootstrap(keys: np.ndarray, tree: int) -> np.ndarray:
    """How often a tree draws each row."""
    hashes = scatter(keys ^ scatter(np.array([tree + 1], np.uint64)))
    return np.searchsorted(_DRAWS, (hashes >> np.uint64(11)) / float(1 << 53), "right")


def considered(paths: np.ndarray, features: int) -> np.ndarray:
    """The random feature positions that each node considers: the square root of their number, in order."""
    few = max(1, int(features ** 0.5))
    salts = scatter(np.arange(1, features + 1, dtype=np.uint64))
    order = scatter(paths[:, None] + salts)
    return np.sort(np.argpartition(order, few - 1, axis=1)[:, :few] if few < features else
                   np.tile(np.arange(features), (len(paths), 1)), axis=1)


def first_path(tree: int) -> np.uint64:
    return scatter(np.array([tree], np.uint64) + np.uint64(1 << 40))[0]


def next_path(paths: np.ndarray, side: int) -> np.ndarray:
    return scatter(paths * np.uint64(2) + np.uint64(1 + side))


def impurity(n0: np.ndarray, n1: np.ndarray, weights: tuple[float, float]) -> np.ndarray:
    """Half the weighted Gini impurity of a side with these class counts, times its weight."""
    a, b = n0 * np.float32(weights[0]), n1 * np.float32(weights[1])
    whole = a + b
    a *= b
    a /= whole
    return a


def chance(n0: np.ndarray, n1: np.ndarray, weights: tuple[float, float]) -> np.ndarray:
    """A leaf's weighted share of class 1, in parts of ``ONE``."""
    return np.round(ONE * n1 * weights[1] / np.maximum(n0 * weights[0] + n1 * weights[1], 1e-300)).astype(np.int64)


def best_cuts(packed: np.ndarray, weights: tuple[float, float]) -> tuple[np.ndarray, np.ndarray]:
    """The least impurity of both sides and the last bin of the left one, for histograms along the last axis.

    A cut that leaves a side fewer than ``MIN_LEAF`` rows has an infinite impurity.
    """
    n0, n1 = _counts(np.cumsum(packed, axis=-1))
    n = n0 + n1
    few = (n[..., :-1] < MIN_LEAF) | (n[..., :-1] > n[..., -1:] - MIN_LEAF)
    with np.errstate(invalid="ignore"):  # empty sides are among the few
        score = impurity(n0[..., :-1], n1[..., :-1], weights)
        score += impurity(n0[..., -1:] - n0[..., :-1], n1[..., -1:] - n1[..., :-1], weights)
    score[few] = np.inf
    at = score.argmin(-1)
    return np.take_along_axis(score, at[..., None], -1)[..., 0], at


def _counts(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of class 0 and 1 in packed sums."""
    ones = np.floor(packed * (1 / _SECOND))
    return (packed - ones * _SECOND).astype(np.float32), ones.astype(np.float32)


@dataclass
class _Rows:
    """Rows on their way down: row number, packed draws (0 for rows to be predicted) and node."""
    row: np.ndarray
    drawn: np.ndarray
    node: np.ndarray

    def take(self, at: np.ndarray, node: np.ndarray | None = None) -> _Rows:
        return _Rows(self.row[at], self.drawn[at], self.node[at] if node is None else node)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions from each start on, ``sizes`` of them."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def candidate_votes(bins: np.ndarray, label: np.ndarray, keys: np.ndarray, selected: list[int], candidates: list[int],
                    trees: list[int], weights: tuple[float, float]) -> np.ndarray:
    """Summed chances of class 1 for rows to be predicted, one line per candidate.

    ``bins`` has a line per feature and a column per row: first the training rows, which have
    ``label`` and ``keys``, then the rows to be predicted. ``trees`` are the numbers of the trees to
    grow; ``weights`` are those of the two classes.
    """
    known, rows = len(label), bins.shape[1]
    held, n_features = rows - known, len(selected) + 1
    flat, wanted = np.ascontiguousarray(bins).ravel(), np.array(candidates)
    lines = np.array([*selected, -1], np.int64)
    draws = [bootstrap(keys, t) for t in trees]
    unit = np.where(label > 0, _SECOND, 1.0)
    drawn = [np.flatnonzero(d) for d in draws]
    at = _Rows(np.concatenate([np.r_[d, known:rows] for d in drawn]),
               np.concatenate([np.r_[unit[d] * n[d], np.zeros(held)] for d, n in zip(drawn, draws)]),
               np.repeat(np.arange(len(trees)), [len(d) + held for d in drawn]))
    tree, owner = np.arange(len(trees)), np.full(len(trees), -1)
    path = np.array([first_path(t) for t in trees], np.uint64)
    follows = np.ones((len(trees), len(candidates)), bool)  # which candidates have had no split of their own so far
    shared = np.zeros((len(trees), held), np.int64)  # leaf values where a candidate has no nodes of its own
    own: list[tuple[np.ndarray, ...]] = []
    for depth in range(MAX_DEPTH + 1):
        n0, n1 = _counts(np.bincount(at.node, at.drawn, len(tree)))
        with np.errstate(invalid="ignore"):  # nodes that hold only rows to be predicted
            whole = impurity(n0, n1, weights) * np.float32(1 - 1e-6)
        open_ = (n0 > 0) & (n1 > 0) & (n0 + n1 >= 2 * MIN_LEAF) & (depth < MAX_DEPTH)
        score, cut, line = np.where(open_, whole, -1), np.zeros(len(tree), np.int64), np.full(len(tree), -1)
        number = np.cumsum(open_) - 1
        nodes = np.flatnonzero(open_)
        moving = at.take(np.flatnonzero(open_[at.node] & (at.drawn > 0)))
        moving.node = number[moving.node]
        first_cell = moving.node * BINS
        chosen = considered(path[nodes], n_features) if len(nodes) else np.zeros((0, 1), np.int64)
        for place in chosen.T:
            feature = np.where(place == n_features - 1, np.where(owner[nodes] < 0, -1, wanted[owner[nodes]]), lines[place])
            if feature.max(initial=-1) < 0:
                continue
            cells = flat[(np.maximum(feature, 0) * rows)[moving.node] + moving.row] + first_cell
            found, last = best_cuts(np.bincount(cells, moving.drawn, len(nodes) * BINS).reshape(-1, BINS), weights)
            better = np.flatnonzero((feature >= 0) & (found < score[nodes]))
            score[nodes[better]], cut[nodes[better]], line[nodes[better]] = found[better], last[better], feature[better]
        # nodes shared by all candidates where the candidate is considered: each may split there by itself
        asking = nodes[(owner[nodes] < 0) & (chosen[:, -1] == n_features - 1)]
        pairs = _candidate_cuts(flat, rows, at, asking, wanted, follows, score, weights)
        follows[pairs[0], pairs[1]] = False
        copies, made = _own_children(flat, rows, at, pairs, wanted)
        # rows in leaves that are to be predicted
        ended = np.flatnonzero((line < 0)[at.node] & (at.drawn == 0))
        value = chance(n0.astype(float), n1.astype(float), weights)
        node, row = at.node[ended], at.row[ended] - known
        alone = owner[node] >= 0
        shared[tree[node[~alone]], row[~alone]] = value[node[~alone]]
        own.append((owner[node[alone]], tree[node[alone]], row[alone], value[node[alone]]))
        # the others go on to the next level
        going = np.flatnonzero(line >= 0)
        number = np.zeros(len(tree), np.int64)
        number[going] = np.arange(len(going))
        on = np.flatnonzero((line >= 0)[at.node])
        node = at.node[on]
        right = flat[line[node] * rows + at.row[on]] > cut[node]
        rest = at.take(on, 2 * number[node] + right)
        at = _Rows(*(np.concatenate([a, b]) for a, b in zip((rest.row, rest.drawn, rest.node),
                                                            (copies.row, copies.drawn, copies.node + 2 * len(going)))))
        parents = np.concatenate([going, pairs[0]])
        tree = np.repeat(tree[parents], 2)
        owner = np.repeat(np.concatenate([owner[going], made]), 2)
        follows = np.repeat(follows[parents], 2, axis=0)
        path = np.column_stack([next_path(path[parents], side) for side in (0, 1)]).ravel()
        if not len(tree):
            break
    votes = np.tile(shared.sum(0), (len(candidates), 1))
    of, t, row, value = (np.concatenate(x) for x in zip(*own))
    return votes + np.bincount(of * held + row, value - shared[t, row], len(candidates) * held).astype(np.int64).reshape(-1, held)


def _candidate_cuts(flat, rows, at, asking, wanted, follows, score, weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, candidate, cut) where a candidate splits a shared node better than all else considered there."""
    if not len(asking):
        return (np.zeros(0, np.int64),) * 3
    number = np.full(len(score), -1)
    number[asking] = np.arange(len(asking))
    in_asking = np.flatnonzero((number[at.node] >= 0) & (at.drawn > 0))
    node, row, drawn = number[at.node[in_asking]], at.row[in_asking], at.drawn[in_asking]
    found = []
    together = max(1, _CELLS // max(len(row), len(asking) * BINS))
    for start in range(0, len(wanted), together):
        some = wanted[start:start + together]
        cells = (np.arange(len(some))[:, None] * len(asking) + node) * BINS + flat[some[:, None] * rows + row]
        sums = np.bincount(cells.ravel(), np.tile(drawn, len(some)), len(some) * len(asking) * BINS)
        best, last = best_cuts(sums.reshape(len(some), len(asking), BINS), weights)
        c, n = np.nonzero((best < score[asking]) & follows[asking, start:start + together].T)
        found.append((asking[n], c + start, last[c, n]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _own_children(flat, rows, at, pairs, wanted) -> tuple[_Rows, np.ndarray]:
    """Copies of a node's rows for every candidate that splits it, in two new nodes each."""
    node, candidate, cut = pairs
    if not len(node):
        return at.take(np.zeros(0, np.int64)), candidate
    splits = np.zeros(at.node.max(initial=0) + 1, bool)
    splits[node] = True
    inside = np.flatnonzero(splits[at.node])
    inside = inside[np.argsort(at.node[inside], kind="stable")]
    starts = np.searchsorted(at.node[inside], node)
    sizes = np.searchsorted(at.node[inside], node, "right") - starts
    copied = inside[_ranges(starts, sizes)]
    pair = np.repeat(np.arange(len(node)), sizes)
    right = flat[wanted[candidate[pair]] * rows + at.row[copied]] > cut[pair]
    return at.take(copied, 2 * pair + right), candidate
