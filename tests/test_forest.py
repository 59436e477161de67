import datetime

import pytest
from pyspark.sql import functions as F

from prunewood.operators import forest as forests, prep, split, weights
from prunewood.plans import jobs, rfe

KEYS = ["epk_id", "report_dt"]
SMALL = forests.ForestParams(num_trees=10, max_depth=5, max_bins=32)


def planted(spark, n=1200):
    d = datetime.date(2023, 1, 31)
    rows = []
    for i in range(n):
        signal = (i * 7919) % 100
        target = 1 if signal > 70 else 0
        rows.append((i, d, target, float(signal), float((i * 31) % 17), 1.0,
                     "hi" if target and i % 3 else ["lo", "mid"][i % 2], bool(i % 2)))
    return spark.createDataFrame(rows, "epk_id bigint, report_dt date, target int, signal_amt double, "
                                       "noise_amt double, const_amt double, grade string, has_x boolean")


def test_forest_round_recovers_signal_and_constant_is_zero(spark):
    df = planted(spark)
    train, test = split.train_test(df, KEYS, "target", seed=1)
    train = weights.with_sample_weight(train, "target", weights.weight_values(train, "target"))
    features = ["signal_amt", "noise_amt", "const_amt", "grade", "has_x"]
    scorer = rfe.ForestRounds(train, test, KEYS, "target", features, SMALL)
    try:
        record = scorer(features)
    finally:
        scorer.release()
    imp = record.importances
    assert max(imp, key=imp.get) == "signal_amt"
    assert imp["const_amt"] == 0.0
    assert sum(imp.values()) == pytest.approx(1.0)
    assert len(record.metrics) == 12
    assert all(0.0 <= v <= 1.0 for v in record.metrics.values())


def test_same_seed_same_forest_whatever_the_partitioning(spark):
    df = planted(spark, 600)
    features = ["signal_amt", "noise_amt", "grade"]
    fitted = prep.fit_typed_prep(df, features)
    results = []
    for parts in (1, 5):
        rows = forests.stable_layout(df.repartition(parts), KEYS, 4)
        vec = prep.assembler(fitted.vector_columns(features)).transform(fitted.model.transform(rows))
        results.append(forests.importances(forests.fit_forest(vec, SMALL, weight=None), features))
    assert results[0] == results[1]


def test_prediction_columns(spark):
    df = planted(spark, 400)
    features = ["signal_amt", "grade"]
    fitted = prep.fit_typed_prep(df, features)
    vec = prep.assembler(fitted.vector_columns(features)).transform(fitted.model.transform(df))
    model = forests.fit_forest(vec, SMALL, weight=None)
    out = forests.scored_rows(model.transform(vec), KEYS).collect()
    for r in out:
        assert sum(r.raw) == pytest.approx(10.0)
        assert sum(r.probability) == pytest.approx(1.0)
        assert r.prediction == (1.0 if r.probability[1] > r.probability[0] else 0.0)
    summary = forests.tree_summary(spark, model).collect()
    assert len(summary) == 10
    assert all(t.depth <= 5 and t.nodes % 2 == 1 and t.nodes <= 2 ** (t.depth + 1) - 1 for t in summary)


def test_rfe_job_end_to_end_and_saved_model_scores_raw_rows(spark, tmp_path):
    df = planted(spark, 900)
    # made-up dirty rows: a copy, a null key and a bad label
    dirty = df.unionByName(df.limit(1)).unionByName(
        spark.createDataFrame([(None, datetime.date(2023, 1, 31), 0, 1.0, 1.0, 1.0, "lo", True),
                               (5000, datetime.date(2023, 1, 31), 2, 1.0, 1.0, 1.0, "lo", True)], df.schema))
    run = jobs.rfe_selection_job(spark, dirty, str(tmp_path / "work"), output_table="rfe_t",
                                 report_folder=str(tmp_path / "reports"), model_folder=str(tmp_path / "models"),
                                 k=2, step=0.2, params=SMALL)
    assert run.selected.count() == 2
    assert "signal_amt" in run.features
    assert run.table.count() == 900
    assert [len(r.features) for r in run.rounds][-1] == 2
    model = jobs.writers.load_model(run.paths["model"])
    before = jobs.score_with_model(run.rounds[-1].model, df, KEYS).collect()
    after = jobs.score_with_model(model, df, KEYS).collect()
    assert sorted(before) == sorted(after)
    again = jobs.rfe_selection_job(spark, dirty, str(tmp_path / "work2"), output_table="rfe_t",
                                   report_folder=str(tmp_path / "reports"), model_folder=str(tmp_path / "models"),
                                   k=2, step=0.2, params=SMALL)
    assert again.timestamp != run.timestamp
    assert {r.feature for r in again.selected.collect()} == {r.feature for r in run.selected.collect()}
    assert spark.read.table("rfe_t").count() == 900


def test_typed_pipeline_scores_raw_rows(spark):
    df = planted(spark, 300)
    model = rfe.fit_typed_pipeline(df, ["signal_amt", "grade", "has_x"], SMALL, weight=None)
    out = model.transform(df.drop("target")).select("prediction").collect()
    assert len(out) == 300


def test_stopped_run_reruns_to_the_same_result(spark, tmp_path):
    df = planted(spark, 700)
    folders = dict(report_folder=str(tmp_path / "reports"), model_folder=str(tmp_path / "models"))

    def stop_after_two(index, record):
        if index >= 1:
            raise jobs.StopRun("stopped")

    with pytest.raises(jobs.StopRun):
        jobs.rfe_selection_job(spark, df, str(tmp_path / "w1"), output_table="rerun_t", k=1,
                               params=SMALL, on_round=stop_after_two, **folders)
    left = sorted(p.name for p in tmp_path.iterdir())
    rerun = jobs.rfe_selection_job(spark, df, str(tmp_path / "w2"), output_table="rerun_t", k=1,
                                   params=SMALL, **folders)
    whole = jobs.rfe_selection_job(spark, df, str(tmp_path / "w3"), k=1, params=SMALL)
    assert rerun.features == whole.features
    assert [len(r.features) for r in rerun.rounds] == [len(r.features) for r in whole.rounds]
    assert (tmp_path / "w1").exists() and "w1" in left
    assert spark.read.table("rerun_t").count() == 700
    assert rerun.timestamp in rerun.paths["model"]


def test_forward_job_writes_pick_report(spark, tmp_path):
    df = planted(spark, 600).withColumnRenamed("has_x", "has_x_nflag").withColumn("age", F.lit(30))
    run = jobs.forward_selection_job(spark, df, str(tmp_path / "w"), subsample=400,
                                     report_folder=str(tmp_path / "reports"), k=2, folds=3, params=SMALL)
    picks = run.history.orderBy("step").collect()
    assert [p.step for p in picks] == [1, 2]
    assert len({p.feature for p in picks}) == 2
    assert all(0.0 <= p.f1 <= 1.0 for p in picks)
    assert "age" in run.dropped
    path = run.paths["selected-features"]
    with open(path.replace("file:", "")) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "feature,f1"
    assert [line.split(",")[0] for line in lines[1:]] == [p.feature for p in picks]
    with pytest.raises(ValueError):
        jobs.forward_selection_job(spark, df, str(tmp_path / "w2"), subsample=601, k=1, params=SMALL)


def test_training_partitions_follow_the_rows_alone():
    assert [forests.training_partitions(n) for n in (0, 1, 25_001, 10**6, 10**7, 10**9)] == [1, 1, 2, 40, 64, 1000]
