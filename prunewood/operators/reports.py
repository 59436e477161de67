"""Reshaping of run histories into the reports that selection runs write.

* importance history: one row per feature, one entry per round, empty once it is gone;
* metric history: the twelve ``{set}_{metric}`` columns of each round melted into rows;
* selection history: forward-selection picks in step order with the F1 of the set so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prunewood.functions import quoted
from prunewood.operators.forward import TIE_TOLERANCE, mean_fold_f1

SETS = ("train", "test")
METRIC_NAMES = ("areaUnderROC", "areaUnderPR", "accuracy", "precisionByLabel", "recallByLabel",
                "fMeasureByLabel")
METRIC_COLUMNS = tuple(f"{s}_{m}" for s in SETS for m in METRIC_NAMES)


def importance_history(log: DataFrame, run: Sequence[str] = ("run_id",), round_col: str = "round",
                       feature: str = "feature", importance: str = "importance") -> DataFrame:
    """One row per run and feature: ``importances``, one entry per round ``0..R-1``.

    ``R`` is the run's largest round plus one; an entry is null where the feature was not
    in that round. A feature's rounds are few (one per elimination round), so they are
    gathered per feature.
    """
    run = list(run)
    distinct = log.dropDuplicates([*run, round_col, feature])
    per_feature = distinct.groupBy(*[quoted(r) for r in run], quoted(feature)).agg(
        F.map_from_entries(F.collect_list(F.struct(quoted(round_col), quoted(importance))))
        .alias("__by_round"))
    rounds = distinct.groupBy(*[quoted(r) for r in run]).agg(
        (F.max(quoted(round_col)) + 1).alias("__rounds"))
    joined = per_feature.join(rounds, on=run, how="inner")
    entries = F.transform(F.sequence(F.lit(0), F.col("__rounds") - 1),
                          lambda r: F.try_element_at(F.col("__by_round"), r))
    return joined.select(*[quoted(r) for r in run], quoted(feature),
                         entries.cast("array<double>").alias("importances"))


def importance_report(history: DataFrame, rounds: int, feature: str = "feature") -> DataFrame:
    """The importance report of one run: feature, then one column per round, ``0``, ``1``..."""
    return history.select(quoted(feature), *[
        F.try_element_at("importances", F.lit(r + 1)).alias(str(r)) for r in range(rounds)])


def metric_history(rounds: DataFrame, ids: Sequence[str] = ("run_id", "n_features"),
                   columns: Sequence[str] = METRIC_COLUMNS) -> DataFrame:
    """Twelve rows per round: ids, set, metric and value (null kept).

    A round logged more than once counts once. ``set`` is the part of the column name
    before the first underscore and ``metric`` the rest.
    """
    ids = list(ids)
    distinct = rounds.dropDuplicates(ids).select(*[quoted(i) for i in ids],
                                                 *[quoted(c).cast("double").alias(c) for c in columns])
    melted = distinct.unpivot(ids, list(columns), "__variable", "value")
    parts = F.split(F.col("__variable"), "_", 2)
    return melted.select(*[quoted(i) for i in ids], parts.getItem(0).alias("set"),
                         parts.getItem(1).alias("metric"), F.col("value").cast("double"))


def selection_history(scores: DataFrame, run: Sequence[str] = ("run_id",), step: str = "step",
                      feature: str = "feature", fold: str = "fold", f1: str = "f1") -> DataFrame:
    """Each run's picks by step with ``f1``, the picked candidate's cross-validated score.

    A step's pick is its best candidate that no earlier step picked, even if the log still scores
    those; a step without one gives no row. A run's scores are few (steps by candidates), so each
    run is folded over its steps, carrying the picks so far.
    """
    run = list(run)
    means = mean_fold_f1(scores, [*run, step], feature, fold, f1).filter(~F.isnan("score"))
    steps = means.groupBy(*[quoted(c) for c in [*run, step]]).agg(
        F.collect_list(F.struct(quoted(feature).alias("feature"), "score")).alias("scored"))
    runs = steps.groupBy(*[quoted(r) for r in run]).agg(
        F.array_sort(F.collect_list(F.struct(quoted(step).alias("step"), "scored"))).alias("steps"))
    none = F.array().cast("array<struct<step:int,feature:string,f1:double>>")
    picks = runs.select(*[quoted(r) for r in run],
                        F.explode(F.aggregate("steps", none, _with_next_pick)).alias("pick"))
    return picks.select(*[quoted(r) for r in run], F.col("pick.step").alias(step), F.col("pick.feature").alias(feature),
                        F.col("pick.f1").alias("f1"))


def _with_next_pick(picks: Column, step: Column) -> Column:
    """The picks so far and the best candidate of a step that isn't among them, ties to the smaller name."""
    left = F.filter(step["scored"], lambda c: ~F.exists(picks, lambda p: p["feature"] == c["feature"]))
    best = F.array_max(F.transform(left, lambda c: c["score"]))
    equal = F.filter(left, lambda c: c["score"] >= best - TIE_TOLERANCE)
    pick = F.array_min(equal)
    return F.when(F.size(left) == 0, picks).otherwise(F.concat(picks, F.array(F.struct(
        step["step"].cast("int").alias("step"), pick["feature"].alias("feature"), pick["score"].alias("f1")))))
