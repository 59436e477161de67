"""Laws of the forest-backed queries on the sf0.01 tables; learned values stay open."""

import pytest

from prunewood.plans import queries as q


def test_fit_forest_laws(spark, sf001):
    trees = q.fit_forest(spark, sf001).collect()
    assert len(trees) == 200
    assert sorted(t.tree for t in trees) == list(range(200))
    assert all(t.depth <= 7 and t.nodes % 2 == 1 and t.nodes <= 2 ** (t.depth + 1) - 1 for t in trees)


def test_feature_importance_laws(spark, sf001):
    imp = {r.feature: r.importance for r in q.feature_importances(spark, sf001).collect()}
    assert len(imp) == 19
    assert all(v >= 0 for v in imp.values())
    assert sum(imp.values()) == pytest.approx(1.0)
    assert imp["base_rate"] == 0.0
    top = sorted(imp, key=imp.get, reverse=True)[:4]
    assert "income_amt" in top


def test_predict_forest_laws(spark, sf001):
    rows = q.predict_forest(spark, sf001).collect()
    test_rows = q.holdout_split(spark, sf001).filter("set = 'test'").count()
    assert len(rows) == test_rows
    assert len({(r.epk_id, r.report_dt) for r in rows}) == test_rows
    for r in rows[:500]:
        assert sum(r.raw) == pytest.approx(200.0)
        assert sum(r.probability) == pytest.approx(1.0)
        assert r.prediction == (1.0 if r.probability[1] > r.probability[0] else 0.0)


def test_rfe_round_laws(spark, sf001):
    rows = q.rfe_round(spark, sf001).collect()
    assert len(rows) == 12
    assert {r.n_features for r in rows} == {19}
    assert all(0.0 <= r.value <= 1.0 for r in rows)


def test_balanced_forest_query_on_a_sample(spark, sf0001, monkeypatch):
    monkeypatch.setattr(q.forests, "MAX_BALANCED_ROWS", 100)
    trees = q.fit_balanced_forest(spark, sf0001).collect()
    assert len(trees) == 100
    assert all(t.depth <= 30 and 1 <= t.nodes <= 2 * 100 // 5 for t in trees)


def test_stored_test_rows_need_no_second_cleaning(spark, sf0001, tmp_path):
    scorer, _, test = q._typed_forest(spark, sf0001, test_path=str(tmp_path / "test"))
    try:
        assert "Exchange" not in test._jdf.queryExecution().executedPlan().toString()
        assert test.count() == scorer.test.count() > 0
    finally:
        scorer.release()
