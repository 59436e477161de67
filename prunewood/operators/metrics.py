"""Evaluation of scored rows: confusion counts, threshold metrics and curve areas.

All metrics are unweighted and computed per group (for example per model, round and set).
Class 1 is the positive class; a prediction of 1.0 is a positive prediction.

Curve areas follow the trapezoid rule with one point per distinct score, highest first;
tied scores form one point. ROC starts at (0, 0) and ends at (1, 1). Precision-recall
starts at recall 0 with the first point's precision, and is not average precision. Rows
with a NaN score are left out of the areas.

Plan: one aggregate turns rows into (group, score) counts, so a group holding a third of
all rows is just its distinct scores. Running sums over the scores are built in two levels:
approximate quantiles cut each group's scores into ordered buckets, a running sum over the
bucket totals gives each bucket's offset, and a running sum inside each bucket finishes the
job, so no task sorts a whole large group. Every area is then a plain sum over the points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prunewood.functions import quoted, ratio_or_zero

METRICS = ("areaUnderROC", "areaUnderPR", "accuracy", "precisionByLabel", "recallByLabel",
           "fMeasureByLabel")
PREFIX_BUCKETS = 64


def _groups(group: Sequence[str]) -> list[str]:
    return list(group) if group else []


def _with_group(df: DataFrame, group: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """A single-group table gets a constant group column so that joins keep a key."""
    if group:
        return df, list(group)
    return df.withColumn("__group", F.lit(0)), ["__group"]


# ---------------------------------------------------------------- threshold metrics

def confusion_counts(scored: DataFrame, group: Sequence[str], prediction: str = "prediction",
                     label: str = "target") -> DataFrame:
    """TP, FP, FN and TN per group, from one aggregate."""
    pos_pred = quoted(prediction) == 1.0
    pos_true = quoted(label) == 1
    return scored.groupBy(*[quoted(g) for g in _groups(group)]).agg(
        F.count_if(pos_pred & pos_true).cast("bigint").alias("tp"),
        F.count_if(pos_pred & ~pos_true).cast("bigint").alias("fp"),
        F.count_if(~pos_pred & pos_true).cast("bigint").alias("fn"),
        F.count_if(~pos_pred & ~pos_true).cast("bigint").alias("tn"),
    )


def accuracy_col() -> Column:
    return ratio_or_zero(F.col("tp") + F.col("tn"),
                         F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))


def precision_col() -> Column:
    return ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))


def recall_col() -> Column:
    return ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))


def f1_col() -> Column:
    return ratio_or_zero(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


THRESHOLD_METRICS = {
    "accuracy": accuracy_col,
    "precisionByLabel": precision_col,
    "recallByLabel": recall_col,
    "fMeasureByLabel": f1_col,
}


def threshold_metrics(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1 from confusion counts.

    A ratio with a zero denominator is 0: precision when nothing is predicted positive,
    recall when the group has no positive label.
    """
    return counts.select(*[quoted(g) for g in _groups(group)],
                         *[fn().alias(name) for name, fn in THRESHOLD_METRICS.items()])


# ---------------------------------------------------------------- curves


def cumulative_counts(counts: DataFrame, group: Sequence[str], order: str = "score",
                      values: Sequence[str] = ("p", "n"), buckets: int = PREFIX_BUCKETS) -> DataFrame:
    """Inclusive running sums of ``values`` over ``order`` descending, within each group.

    ``counts`` holds one row per group and distinct ``order`` value. Adds ``cum_<v>`` for
    each value and the group totals ``all_<v>``. The sums are built in two levels, over ordered
    buckets and inside each bucket, so no task holds a whole group.
    """
    g = [quoted(c) for c in group]
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*g).agg(
        F.percentile_approx(quoted(order), fractions, 10 * buckets).alias("__bounds"))
    # halving steps find how many bounds aren't above a value; comparing with each of them would take most of the time here
    ordered = counts.join(bounds, on=list(group), how="inner").withColumn("__below", F.lit(0))
    for step in (1 << i for i in reversed(range((buckets - 1).bit_length()))):
        reached = F.get("__bounds", F.col("__below") + (step - 1)) <= F.col(order)
        ordered = ordered.withColumn("__below", F.col("__below") + F.when(reached, step).otherwise(0))
    ordered = ordered.withColumn("__bucket", buckets - 1 - F.col("__below")).drop("__bounds", "__below")
    totals = ordered.groupBy(*g, "__bucket").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    before = Window.partitionBy(*g).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = totals.select(
        *g, "__bucket",
        *[F.coalesce(F.sum(f"__t_{v}").over(before), F.lit(0)).alias(f"__o_{v}") for v in values],
        *[F.sum(f"__t_{v}").over(whole).alias(f"all_{v}") for v in values])
    running = Window.partitionBy(*g, "__bucket").orderBy(F.desc(order)).rowsBetween(
        Window.unboundedPreceding, 0)
    joined = ordered.join(offsets, on=[*group, "__bucket"], how="inner")
    return joined.select(
        *[c for c in counts.columns],
        *[(F.col(f"__o_{v}") + F.sum(v).over(running)).alias(f"cum_{v}") for v in values],
        *[F.col(f"all_{v}") for v in values])


def _area_terms(cum: DataFrame) -> DataFrame:
    """Per-point trapezoid terms of the ROC and PR areas from cumulative counts."""
    p, n = F.col("p").cast("double"), F.col("n").cast("double")
    tp, fp = F.col("cum_p").cast("double"), F.col("cum_n").cast("double")
    all_p, all_n = F.col("all_p").cast("double"), F.col("all_n").cast("double")
    prec = F.try_divide(tp, tp + fp)
    prev_tp, prev_fp = tp - p, fp - n
    prev_prec = F.when(prev_tp + prev_fp > 0, F.try_divide(prev_tp, prev_tp + prev_fp)).otherwise(prec)
    return cum.select(
        "*",
        F.try_divide(n * (tp - p / 2.0), all_p * all_n).alias("__roc"),
        (F.try_divide(p, all_p) * (prec + prev_prec) / 2.0).alias("__pr"),
    )


def _areas_from_points(points: DataFrame, group: Sequence[str]) -> DataFrame:
    terms = _area_terms(cumulative_counts(points, group))
    # a sum of fractions can pass 1 by a rounding step; an area never does
    def unit(c):
        return F.least(F.lit(1.0), F.greatest(F.lit(0.0), c))
    return terms.groupBy(*[quoted(c) for c in group]).agg(
        F.when((F.max("all_p") > 0) & (F.max("all_n") > 0), unit(F.sum("__roc"))).alias("area_under_roc"),
        F.when(F.max("all_p") > 0, unit(F.sum("__pr"))).alias("area_under_pr"),
    )


def score_counts(df: DataFrame, group: Sequence[str], score: str = "score", prediction: str | None = "prediction",
                 label: str = "target") -> DataFrame:
    """One aggregate per group and distinct score: positives and negatives for the curves
    (0 for a NaN score, which stays a key of its own) and, with a prediction column, the
    confusion counts of those rows."""
    s = quoted(score).cast("double")
    valid = s.isNotNull() & ~F.isnan(s)
    y1 = quoted(label) == 1
    aggs = [F.count_if(valid & y1).alias("p"), F.count_if(valid & ~y1).alias("n")]
    if prediction is not None:
        yhat = quoted(prediction) == 1.0
        aggs += [F.count_if(yhat & y1).alias("tp"), F.count_if(yhat & ~y1).alias("fp"),
                 F.count_if(~yhat & y1).alias("fn"), F.count_if(~yhat & ~y1).alias("tn")]
    return df.groupBy(*[quoted(c) for c in group], s.alias("score")).agg(*aggs)


def _curve_points(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    return counts.filter(F.col("score").isNotNull() & ~F.isnan("score")).select(
        *[quoted(c) for c in group], "score", "p", "n")


def curve_areas(scored: DataFrame, group: Sequence[str], score: str = "score",
                label: str = "target") -> DataFrame:
    """ROC and PR areas per group, with every distinct score a point of the curve.

    Every group of ``scored`` gets a row; the ROC area is null when a class is missing
    among the non-NaN scores, the PR area when there is no positive.
    """
    df, g = _with_group(scored, group)
    counts = score_counts(df, g, score, None, label)
    areas = _areas_from_points(_curve_points(counts, g), g)
    every = counts.select(*[quoted(c) for c in g]).distinct()
    out = every.join(areas, on=g, how="left")
    return out.drop("__group") if not group else out


def evaluate(scored: DataFrame, group: Sequence[str], score: str = "score",
             prediction: str = "prediction", label: str = "target") -> DataFrame:
    """All six metrics per group in long form: group columns, metric, value.

    One aggregate per group and score feeds both the curves and the confusion counts, so
    the scored rows are read once.
    """
    df, g = _with_group(scored, group)
    out = evaluate_counts(score_counts(df, g, score, prediction, label), g)
    return out.drop("__group") if not group else out


def evaluate_counts(counts: DataFrame, g: Sequence[str]) -> DataFrame:
    """``evaluate`` from the ``score_counts`` of at least one group column. It reads them several times."""
    confusion = counts.groupBy(*[quoted(c) for c in g]).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")])
    areas = _areas_from_points(_curve_points(counts, g), g)
    wide = threshold_metrics(confusion, g).join(areas, on=g, how="left")
    names = {"areaUnderROC": "area_under_roc", "areaUnderPR": "area_under_pr",
             **{m: m for m in THRESHOLD_METRICS}}
    long = wide.select(*[quoted(c) for c in g], F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(names[m]).cast("double").alias("value"))
        for m in METRICS])).alias("__m"))
    return long.select(*[quoted(c) for c in g], "__m.metric", "__m.value")
