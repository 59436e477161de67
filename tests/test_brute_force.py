"""Spark operators against plain-Python versions of the same rules, on random inputs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from prunewood.operators import elimination, split


def quantile(values, step):
    v = sorted(values)
    h = (len(v) - 1) * step
    lo = math.floor(h)
    frac = h - lo
    if frac == 0:
        return v[lo]
    return v[lo] + frac * (v[lo + 1] - v[lo])


def step_by_hand(features, step, k):
    n = len(features)
    if n <= k:
        return None
    t = quantile(list(features.values()), step)
    survivors = {f for f, v in features.items() if v > t}
    if n * (1 - step) > k and len(survivors) >= k:
        return survivors, "quantile"
    top = sorted(features, key=lambda f: (-features[f], f))[:k]
    return set(top), "top_k"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_elimination_step_matches_hand_rule(spark, seed):
    rng = random.Random(seed)
    rounds = {}
    for r in range(60):
        n = rng.randint(1, 12)
        pool = [0.0, 0.0, 0.1, 0.25, round(rng.random(), 2)]
        rounds[r] = {f"f{i:02d}": rng.choice(pool) if rng.random() < 0.6 else round(rng.random(), 4)
                     for i in range(n)}
    rows = [(r, f, v) for r, fs in rounds.items() for f, v in fs.items()]
    df = spark.createDataFrame(rows, "round int, feature string, importance double")
    got = {}
    for row in elimination.elimination_step(df, ["round"], 0.2, 3).collect():
        got.setdefault(row["round"], (set(), row["branch"]))[0].add(row["feature"])
    for r, fs in rounds.items():
        expected = step_by_hand(fs, 0.2, 3)
        if expected is None:
            assert r not in got
        else:
            assert got[r] == expected, (r, fs)


def test_tiles_match_ntile_ranking(spark):
    # the two-level rank equals a global rank by the same hash within each class
    import datetime
    d = datetime.date(2023, 1, 31)
    df = spark.createDataFrame([(i, d, i % 3 == 0) for i in range(997)], "epk_id bigint, report_dt date, flag boolean")
    df = df.withColumn("target", F.col("flag").cast("int")).drop("flag")
    ranked = split.class_rank(df, ["epk_id", "report_dt"], "target", "tiles:9", buckets=7).collect()
    from prunewood.functions import row_hash
    hashed = df.withColumn("h", row_hash("tiles:9", ["epk_id", "report_dt"])).collect()
    by_class = {}
    for r in hashed:
        by_class.setdefault(r.target, []).append(((r.h % 7 + 7) % 7, r.h, r.epk_id))
    expected = {}
    for label, items in by_class.items():
        for i, (_, _, key) in enumerate(sorted(items)):
            expected[key] = i
    assert {r.epk_id: r["__rank"] for r in ranked} == expected
