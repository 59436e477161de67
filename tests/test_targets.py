"""Elimination for numeric and many-class targets, splits by client and comparisons of searches."""

import collections
import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from prunewood.operators import split
from prunewood.operators.forest import ForestParams
from prunewood.plans import queries as q

SMALL = ForestParams(num_trees=8, max_depth=5, max_bins=128)
KEYS = ["epk_id", "report_dt"]


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return q.snapshots(spark, sf001).select(*KEYS, "target", "income_amt", "credit_limit", "card_txn_qty", "age", "segment",
                                            "overdue_days_qty").persist()


@pytest.mark.parametrize("seed", [1, 2])
def test_clients_stay_together_and_classes_balanced(spark, sf001, odd_dir, seed):
    for base in (sf001, odd_dir):
        clean = q.clean(spark, base)
        tiles = split.client_tiles(clean, KEYS, "epk_id", "target", seed=seed).collect()
        assert len(tiles) == clean.count()
        of_client, rows, most = {}, collections.Counter(), collections.Counter()
        for r in tiles:
            assert of_client.setdefault(r.epk_id, r.tile) == r.tile and 1 <= r.tile <= 5
            rows[r.target, r.tile] += 1
            most[r.target, r.epk_id] += 1
        for label in (0, 1):
            sizes = [rows[label, t] for t in range(1, 6)]
            assert max(sizes) - min(sizes) <= max(n for (c, _), n in most.items() if c == label)
    again = split.client_tiles(clean.repartition(3), KEYS, "epk_id", "target", seed=seed).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, tiles))
