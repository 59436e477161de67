"""Laws of the registered queries that have no SQL restatement, on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from prunewood.operators import prep
from prunewood.plans import queries as q
from test_brute_force import step_by_hand


def test_approximate_median_rank_bound(spark, sf001):
    rows = q.clean(spark, sf001).cache()
    fit = q.fit_rows(rows)
    report = {r.column: r for r in q.impute_median_approx(spark, sf001).collect()}
    assert set(report) == set(q._candidates(rows, "numeric"))
    for column in ["income_amt", "card_txn_qty", "credit_limit", "has_deposit", "age"]:
        values = sorted(v for (v,) in fit.select(prep.as_number(fit, column)).collect() if v is not None)
        m = len(values)
        lo, hi = math.floor(0.499 * m), math.ceil(0.501 * m)
        assert report[column].fill_value in values[max(lo - 1, 0):hi]
        missing = rows.filter(prep.is_missing(rows, column)).count()
        assert report[column].missing_rows == missing
    rows.unpersist()


def test_typed_prep_keeps_present_values(spark, sf001):
    out = {(r.epk_id, r.report_dt): r.features for r in q.typed_prep(spark, sf001).collect()}
    rows = q.clean(spark, sf001).select("epk_id", "report_dt", "income_amt", "age", "has_deposit").collect()
    features = q._candidates(q.clean(spark, sf001))
    i_income, i_age, i_dep = features.index("income_amt"), features.index("age"), features.index("has_deposit")
    assert len(out) == len(rows)
    for r in rows[:3000]:
        vec = out[(r.epk_id, r.report_dt)]
        assert len(vec) == 19
        if r.income_amt is not None and not math.isnan(r.income_amt):
            assert vec[i_income] == r.income_amt
        if r.age is not None:
            assert vec[i_age] == r.age
        if r.has_deposit is not None:
            assert vec[i_dep] == (1.0 if r.has_deposit else 0.0)


def test_named_prep_shape_and_codes(spark, sf001):
    rows = q.named_prep(spark, sf001).collect()
    assert len(rows) == q.clean(spark, sf001).count()
    assert all(len(r.features) == 15 for r in rows)
    codes = [r.features[11] for r in rows]
    assert min(codes) >= -2 and all(c == int(c) for c in codes)
    assert all(r.features[0] in (0.0, 1.0) for r in rows)


def test_sample_folds_laws(spark, sf001):
    rows = q.sample_folds(spark, sf001).collect()
    assert len(rows) == 500 and len({(r.epk_id, r.report_dt) for r in rows}) == 500
    for label in (0, 1):
        s = sum(1 for r in rows if r.target == label)
        for f in range(5):
            assert sum(1 for r in rows if r.target == label and r.fold == f) == s // 5 + (1 if f < s % 5 else 0)


def test_elimination_with_statistic_matches_hand_loop(spark, sf001):
    rounds = q.rfe_with_statistic(spark, sf001).collect()
    stats = {r.feature: r.statistic for r in rounds if r["round"] == 0}
    current = dict(stats)
    expected = []
    while True:
        expected.append(sorted(current))
        if len(current) == 3:
            break
        kept, _ = step_by_hand(current, 0.2, 3)
        current = {f: stats[f] for f in kept}
    got = [sorted(r.feature for r in rounds if r["round"] == i) for i in range(len(expected))]
    assert got == expected
    assert max(r["round"] for r in rounds) == len(expected) - 1
    assert stats["base_rate"] == 0.0
