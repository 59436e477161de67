import pytest
from pyspark.sql import functions as F

from prunewood.operators import elimination, reports
from prunewood.plans import rfe


def importances(spark, values):
    return spark.createDataFrame([(c, float(v)) for c, v in zip("abcde", values)],
                                 "feature string, importance double").withColumn("g", F.lit(1))


@pytest.mark.parametrize("values,step,k,kept", [
    ((.4, .25, .2, .1, .05), 0.2, 2, {"a", "b", "c", "d"}),
    ((.4, .25, .2, .1, .05), 0.5, 2, {"a", "b"}),
    ((.4, .25, .2, .1, .05), 0.5, 3, {"a", "b", "c"}),
    ((.7, .3, 0, 0, 0), 0.2, 3, {"a", "b", "c"}),
    ((0, 0, 0, 0, 0), 0.2, 2, {"a", "b"}),
])
def test_one_elimination_step(spark, values, step, k, kept):
    out = elimination.elimination_step(importances(spark, values), ["g"], step, k)
    assert {r.feature for r in out.collect()} == kept


def test_top_k_lists_ascending(spark):
    out = elimination.keep_top_k(importances(spark, (.4, .25, .2, .1, .05)), ["g"], 3)
    assert {r.feature: r.position for r in out.collect()} == {"c": 1, "b": 2, "a": 3}
    zeros = elimination.keep_top_k(importances(spark, (0, 0, 0, 0, 0)), ["g"], 2)
    assert {r.feature: r.position for r in zeros.collect()} == {"b": 1, "a": 2}


def test_quantile_cut_threshold(spark):
    out = elimination.eliminate_by_quantile(importances(spark, (.4, .25, .2, .1, .05)), ["g"], 0.2)
    assert [r.threshold for r in out.collect()] == pytest.approx([0.09] * 4)
    every_tie = elimination.eliminate_by_quantile(importances(spark, (.2, .2, .2, .2, .2)), ["g"], 0.2)
    assert every_tie.count() == 0


def test_elimination_visits_expected_sizes(spark):
    stats = {f"f{i}": float(i) for i in range(10)}
    rounds = rfe.eliminate(spark, list(stats), rfe.statistic_rounds(stats), k=3, step=0.2)
    assert [len(r.features) for r in rounds] == [10, 8, 6, 4, 3]
    assert set(rounds[-1].features) == {"f7", "f8", "f9"}


@pytest.mark.parametrize("values", [[0.0] * 8, [0.5, 0.5] + [0.0] * 6, [1.0] + [0.0] * 7])
def test_elimination_ends_on_k_despite_ties(spark, values):
    stats = {f"f{i}": v for i, v in enumerate(values)}
    rounds = rfe.eliminate(spark, list(stats), rfe.statistic_rounds(stats), k=3, step=0.2)
    assert len(rounds[-1].features) == 3
    sizes = [len(r.features) for r in rounds]
    assert sizes == sorted(sizes, reverse=True) and len(set(sizes)) == len(sizes)


def test_elimination_rejects_bad_arguments(spark):
    with pytest.raises(ValueError):
        rfe.eliminate(spark, ["a", "b"], rfe.statistic_rounds({"a": 1, "b": 2}), k=3)
    with pytest.raises(ValueError):
        rfe.eliminate(spark, ["a", "b"], rfe.statistic_rounds({"a": 1, "b": 2}), k=1, step=1.0)


def test_no_feature_is_picked_twice_in_a_run(spark):
    # made-up log that goes on scoring what earlier steps picked
    scores = {1: {"a": 0.6, "b": 0.5, "c": 0.1}, 2: {"a": 0.7, "b": 0.4, "c": 0.4 - 1e-14}, 3: {"a": 0.9, "b": 0.8},
              5: {"a": 0.9, "c": 0.3, "d": float("nan")}}
    rows = [(run, step, f, fold, s) for run in (1, 2) for step, of in scores.items() for f, s in of.items() for fold in (0, 1)]
    df = spark.createDataFrame([*rows, (3, 1, "x", 0, float("nan"))], "run_id bigint, step int, feature string, fold int, f1 double")
    found = sorted((r.run_id, r.step, r.feature, round(r.f1, 9)) for r in reports.selection_history(df).collect())
    assert found == [(run, *pick) for run in (1, 2) for pick in [(1, "a", 0.6), (2, "b", 0.4), (5, "c", 0.3)]]


def test_importance_and_metric_history(spark):
    rows = [(7, 0, "a", 0.5), (7, 0, "b", 0.5), (7, 1, "a", 1.0), (7, 1, "a", 1.0)]
    log = spark.createDataFrame(rows, "run_id bigint, round int, feature string, importance double")
    hist = {r.feature: r.importances for r in reports.importance_history(log).collect()}
    assert hist == {"a": [0.5, 1.0], "b": [0.5, None]}
    wide = spark.createDataFrame([(7, 5) + tuple(float(i) for i in range(12))],
                                 ["run_id", "n_features", *reports.METRIC_COLUMNS])
    melted = reports.metric_history(wide.unionByName(wide)).collect()
    assert len(melted) == 12
    assert {(r.set, r.metric) for r in melted} == {(s, m) for s in reports.SETS for m in reports.METRIC_NAMES}
