import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from prunewood.operators import metrics
from prunewood.plans import rfe

HAND = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.4, 0), (0.3, 1), (0.2, 0), (0.1, 0)]


def scored(spark, rows, cut=0.35):
    df = spark.createDataFrame(rows, "score double, target int")
    return df.withColumn("prediction", (F.col("score") > cut).cast("double"))


def values(df):
    return {r.metric: r.value for r in df.collect()}


def test_hand_case(spark):
    got = values(metrics.evaluate(scored(spark, HAND), []))
    assert got == pytest.approx({"areaUnderROC": 0.78125, "areaUnderPR": 0.79375, "accuracy": 0.625,
                                 "precisionByLabel": 0.6, "recallByLabel": 0.75,
                                 "fMeasureByLabel": 2 / 3})


def test_nothing_predicted_positive(spark):
    got = values(metrics.evaluate(scored(spark, HAND, cut=1.0), []))
    assert got["accuracy"] == 0.5
    assert got["precisionByLabel"] == 0.0 and got["recallByLabel"] == 0.0 and got["fMeasureByLabel"] == 0.0


def test_missing_class_gives_null_areas_and_zero_recall(spark):
    got = values(metrics.evaluate(scored(spark, [(0.2, 0), (0.7, 0)]), []))
    assert got["areaUnderROC"] is None and got["areaUnderPR"] is None
    assert got["recallByLabel"] == 0.0


def test_nan_scores_are_left_out_of_areas(spark):
    with_nan = HAND + [(math.nan, 1), (math.nan, 0)]
    got = values(metrics.evaluate(scored(spark, with_nan), []))
    assert got["areaUnderROC"] == pytest.approx(0.78125)
    assert got["accuracy"] == pytest.approx(6 / 10)


def test_few_positives_on_top_of_many_scores(spark):
    df = spark.range(20_000).selectExpr("id / 20000 score", "cast(id >= 19995 as int) target")
    areas = metrics.curve_areas(df, []).first()
    assert (areas.area_under_roc, areas.area_under_pr) == pytest.approx((1.0, 1.0))


def test_grouped_areas_match_ungrouped(spark):
    rows = [(g, s, y) for g in ("a", "b") for s, y in HAND]
    df = spark.createDataFrame(rows, "g string, score double, target int")
    got = {r.g: r.area_under_roc for r in metrics.curve_areas(df, ["g"]).collect()}
    assert got == pytest.approx({"a": 0.78125, "b": 0.78125})


def test_threshold_metrics_agree_with_mllib(spark):
    rows = [(((i * 37) % 101) / 100.0, 1 if (i * 13) % 7 < 3 else 0) for i in range(300)]
    df = scored(spark, rows, cut=0.5)
    ours = values(metrics.evaluate(df, []))
    with_vec = df.withColumn("target_d", F.col("target").cast("double"))
    ev = MulticlassClassificationEvaluator(predictionCol="prediction", labelCol="target_d", metricLabel=1.0)
    for name in ("accuracy", "precisionByLabel", "recallByLabel", "fMeasureByLabel"):
        assert ours[name] == pytest.approx(ev.setMetricName(name).evaluate(with_vec))
    raw = spark.createDataFrame([(Vectors.dense([1 - s, s]), float(y)) for s, y in rows], ["raw", "target"])
    bev = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="target", numBins=0)
    assert ours["areaUnderROC"] == pytest.approx(bev.setMetricName("areaUnderROC").evaluate(raw))
    assert ours["areaUnderPR"] == pytest.approx(bev.setMetricName("areaUnderPR").evaluate(raw))


def test_running_sums_over_buckets(spark):
    rows = [(g, float((i * 7919) % 1009), i % 3, (i * 5) % 4) for g in ("a", "b") for i in range(3000)]
    counts = spark.createDataFrame(rows, "g string, score double, p long, n long").dropDuplicates(["g", "score"])
    got = {(r.g, r.score): (r.cum_p, r.cum_n, r.all_p) for r in
           metrics.cumulative_counts(counts, ["g"], buckets=16).collect()}
    expected, sums = {}, {}
    for r in sorted(counts.collect(), key=lambda r: -r.score):
        p, n = sums.get(r.g, (0, 0))
        sums[r.g] = expected[r.g, r.score] = p + r.p, n + r.n
    assert got == {k: (*v, sums[k[0]][0]) for k, v in expected.items()}


def test_correlations_of_many_features_are_those_of_each(spark):
    names = [f"x{i}" for i in range(9)]
    df = spark.range(50).select((F.col("id") % 2).alias("target"), *[((F.col("id") * (i + 3)) % 7 + F.col("id") % 2 * i).cast("double").alias(f"x{i}") for i in range(9)])
    found = rfe.correlation_statistics(df, names, "target", dict.fromkeys(names, 0.0))
    assert list(found) == names
    assert found == {n: round(abs(df.corr(n, "target")), 6) for n in names}


def test_a_round_reads_its_scored_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch
    df = spark.createDataFrame([("test", t, s, float(s > 0.35)) for s, t in HAND], "set string, target int, score double, prediction double")
    rounds = rfe.ForestRounds.__new__(rfe.ForestRounds)
    rounds.label = "target"
    found = {r.metric: r.value for r in rounds.measure(df.mapInPandas(passed, df.schema))}
    assert seen.value == len(HAND)
    assert found == {r.metric: r.value for r in metrics.evaluate(df, ["set"]).collect()}
