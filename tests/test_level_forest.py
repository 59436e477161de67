from pyspark.sql import functions as F

from prunewood.operators import forest as forests, level_forest, prep
from prunewood.plans import rfe

PARAMS = forests.ForestParams(num_trees=6, max_depth=4, max_bins=32)


def numbered(spark):
    rows = spark.range(1500).select(
        "id", F.pmod("id", F.lit(100)).cast("double").alias("signal"), F.pmod("id", F.lit(17)).cast("double").alias("noise"),
        (F.pmod("id", F.lit(100)) > 70).cast("int").alias("target"))
    return prep.assembler(["signal", "noise"]).transform(rows.coalesce(1)).cache()


def test_forest_predicts_as_its_stored_model_without_a_number_per_row_and_tree(spark):
    rows = numbered(spark)
    assert rows.count() == 1500
    kept = set(spark.sparkContext._jsc.getPersistentRDDs())
    forest = forests.grow_forest(rows, PARAMS, weight=None)
    assert forest.grown is not None
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= kept
    assert forest.importances(["signal", "noise"])["signal"] > 0.9
    mine = forest.predict(rows, ["id"]).select("id", "prediction", forests.class1_score().alias("score"))
    model = forest.model.transform(rows).select("id", F.col("prediction").alias("p"), forests.class1_score().alias("s"))
    both = mine.join(model, "id")
    assert both.count() == 1500
    assert both.filter((F.abs(F.col("score") - F.col("s")) > 1e-9) | (F.col("prediction") != F.col("p"))).count() == 0


def test_later_rounds_take_over_the_cuts_of_the_first_one(spark, monkeypatch):
    asked = []
    found = level_forest.thresholds
    monkeypatch.setattr(level_forest, "thresholds", lambda *given: asked.append(1) or found(*given))
    rows = numbered(spark).drop("features").withColumn("sample_weight", F.lit(1.0))
    rounds = rfe.ForestRounds(rows, rows.filter("id < 300"), ["id"], "target", ["signal", "noise"], PARAMS)
    try:
        rounds(["signal", "noise"])
        later = rounds(["signal"])
    finally:
        rounds.release()
    assert len(asked) == 1
    assert later.importances == {"signal": 1.0}
    assert later.metrics["test", "areaUnderROC"] > 0.95


def test_trees_grown_by_one_task_equal_those_grown_level_by_level(spark, monkeypatch):
    rows = numbered(spark)
    whole = forests.grow_forest(rows, PARAMS, weight=None).grown
    monkeypatch.setattr(level_forest, "WHOLE_BYTES", 0)
    monkeypatch.setattr(level_forest, "BLOCK_ROWS", 500)
    levels = forests.grow_forest(rows, PARAMS, weight=None).grown
    assert whole.shapes() == levels.shapes()
    assert whole.importances() == levels.importances()
    assert all((a.stats == b.stats).all() for a, b in zip(whole.tables, levels.tables))


def test_deep_forests_and_those_for_classes_and_numbers_are_grown_from_bins(spark):
    rows = numbered(spark).withColumn("kind", F.floor(F.col("signal") / 34).cast("double"))
    deep = forests.ForestParams(num_trees=5, max_depth=30, max_bins=32)
    found = {"target": forests.grow_forest(rows, deep, weight=None), "kind": forests.grow_forest(rows, PARAMS, "kind", weight=None),
             "signal": forests.grow_regression(rows, PARAMS, "signal")}
    for label, forest in found.items():
        assert forest.grown is not None
        mine = forest.predict(rows, ["id", label]).select("id", label, "prediction")
        stored = forest.model.transform(rows).select("id", F.col("prediction").alias("p"))
        wrong = mine.join(stored, "id").agg(F.max(F.abs(F.col("prediction") - F.col("p"))),
                                            F.avg(F.abs(F.col("prediction") - F.col(label)))).first()
        assert wrong[0] < 1e-9 and wrong[1] < (5 if label == "signal" else 0.1)
    summary = forests.tree_summary(spark, found["target"]).collect()
    assert summary == forests.tree_summary(spark, found["target"].model).collect()
