"""Many forests grown together against trees grown one by one, and the searches that use them."""

import math

import numpy as np
import pytest

from prunewood.functions import row_hash
from prunewood.operators import shared_trees as trees, split
from test_forest import planted

WEIGHTS = (0.7, 1.9)


def plain_tree(bins, label, keys, features, tree, weights=WEIGHTS):
    """Chances of the rows after the labelled ones, by one tree grown by recursion."""
    known, draws = len(label), trees.bootstrap(keys, tree)
    out = np.zeros(bins.shape[1] - known, np.int64)

    def counts(rows):
        ones = int(draws[rows][label[rows] > 0].sum())
        return int(draws[rows].sum()) - ones, ones

    def impurity(zeros, ones):
        return trees.impurity(np.float32([zeros]), np.float32([ones]), weights)[0]

    def grow(rows, held, path, depth):
        zeros, ones = counts(rows)
        best = None
        if zeros and ones and zeros + ones >= 10 and depth < 30:
            least = impurity(zeros, ones) * np.float32(1 - 1e-6)
            for place in trees.considered(np.array([path]), len(features))[0]:
                for cut in range(31):
                    l0, l1 = counts(rows[bins[features[place], rows] <= cut])
                    if min(l0 + l1, zeros + ones - l0 - l1) >= 5:
                        found = impurity(l0, l1) + impurity(zeros - l0, ones - l1)
                        if found < least:
                            least, best = found, (features[place], cut)
        if best is None:
            out[held - known] = trees.chance(np.array([float(zeros)]), np.array([float(ones)]), weights)[0]
            return
        for side in (0, 1):
            grow(*(r[(bins[best[0], r] > best[1]) == side] for r in (rows, held)),
                 trees.next_path(np.array([path]), side)[0], depth + 1)

    grow(np.flatnonzero(draws), np.arange(known, bins.shape[1]), trees.first_path(tree), 0)
    return out


def made_up_bins(n=300, held=60, features=8, seed=0):
    random = np.random.RandomState(seed)
    bins = random.randint(0, 32, (features, n + held)).astype(np.uint8)
    label = (bins[0, :n].astype(int) + bins[3, :n] + random.randn(n) * 8 > 34).astype(int)
    return bins, label, random.randint(0, 2 ** 62, n).astype(np.uint64)


@pytest.mark.parametrize("selected", [[], [1], [0, 1, 2], [0, 1, 2, 4, 5]])
def test_forests_grown_together_equal_trees_grown_alone(selected):
    bins, label, keys = made_up_bins()
    candidates = [f for f in range(8) if f not in selected]
    votes = trees.candidate_votes(bins, label, keys, selected, candidates, [3, 11], WEIGHTS)
    for candidate, found in zip(candidates, votes):
        alone = sum(plain_tree(bins, label, keys, [*selected, candidate], tree) for tree in (3, 11))
        assert (found == alone).all()


def test_a_tree_draws_about_as_many_rows_as_there_are():
    keys = np.random.RandomState(1).randint(0, 2 ** 62, 20_000).astype(np.uint64)
    draws = trees.bootstrap(keys, 5)
    assert abs(draws.mean() - 1) < 0.03 and abs((draws == 0).mean() - math.exp(-1)) < 0.02
    assert (draws != trees.bootstrap(keys, 6)).any()


TREATMENTS = {"signal_amt": "median", "noise_amt": "median", "const_amt": "median", "grade": "ordinal"}


@pytest.fixture(scope="module")
def folded(spark):
    return split.with_folds(planted(spark, 600), ["epk_id", "report_dt"], "target", 3).persist()
