"""Elimination steps of recursive feature elimination over (group, feature, importance).

A group is one round: for logged runs ``(run_id, round)``, inside a running search a
constant. A round's rows are its features, so a round is bounded by the table's width and
is handled by one window partition.

* quantile cut: drop every feature at or below the ``step`` quantile of the round's
  importances (linear interpolation), keep the others in their order;
* top k: keep the ``k`` most important, ties going to the smaller name, listed in
  ascending importance;
* one elimination step: the quantile cut while ``n * (1 - step) > k`` and the cut leaves at
  least ``k``; otherwise top k. So a search always ends on exactly ``k`` features, even
  when importances tie or are all 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prunewood.functions import quoted


def _w(group: Sequence[str]):
    return Window.partitionBy(*[quoted(g) for g in group])


def with_threshold(imp: DataFrame, group: Sequence[str], step: float,
                   feature: str = "feature", importance: str = "importance") -> DataFrame:
    """Add ``n`` (features in the round) and ``threshold``, the interpolated quantile.

    With values sorted ascending ``v(1..n)`` and ``h = (n - 1) * step`` the threshold is
    ``v(floor(h) + 1) + (h - floor(h)) * (v(floor(h) + 2) - v(floor(h) + 1))``.
    """
    w = _w(group)
    ranked = imp.select(
        "*",
        F.count(F.lit(1)).over(w).alias("n"),
        F.row_number().over(w.orderBy(quoted(importance), quoted(feature))).alias("__asc"),
    )
    h = (F.col("n") - 1).cast("double") * F.lit(float(step))
    lo = F.floor(h)
    located = ranked.select("*", h.alias("__h"), lo.alias("__lo"))
    v_lo = F.max(F.when(F.col("__asc") == F.col("__lo") + 1, quoted(importance))).over(w)
    v_hi = F.max(F.when(F.col("__asc") == F.col("__lo") + 2, quoted(importance))).over(w)
    with_v = located.select("*", v_lo.alias("__vlo"), v_hi.alias("__vhi"))
    frac = F.col("__h") - F.col("__lo")
    threshold = F.when(frac == 0, F.col("__vlo")).otherwise(
        F.col("__vlo") + frac * (F.coalesce(F.col("__vhi"), F.col("__vlo")) - F.col("__vlo")))
    return with_v.withColumn("threshold", threshold).drop("__asc", "__h", "__lo", "__vlo", "__vhi")


def eliminate_by_quantile(imp: DataFrame, group: Sequence[str], step: float,
                          feature: str = "feature", importance: str = "importance") -> DataFrame:
    """Survivors of the quantile cut, with the round's threshold."""
    cut = with_threshold(imp, group, step, feature, importance)
    return cut.filter(quoted(importance) > F.col("threshold")).drop("n")


def with_position(imp: DataFrame, group: Sequence[str], k: int,
                  feature: str = "feature", importance: str = "importance") -> DataFrame:
    """Add ``__desc`` (1 = most important, ties by name) and ``n``."""
    w = _w(group)
    return imp.select(
        "*",
        F.count(F.lit(1)).over(w).alias("n"),
        F.row_number().over(w.orderBy(F.desc(quoted(importance)), quoted(feature))).alias("__desc"),
    )


def keep_top_k(imp: DataFrame, group: Sequence[str], k: int,
               feature: str = "feature", importance: str = "importance") -> DataFrame:
    """The ``k`` most important features; ``position`` lists them in ascending importance."""
    ranked = with_position(imp, group, k, feature, importance)
    kept = ranked.filter(F.col("__desc") <= k)
    return kept.withColumn(
        "position", (F.least(F.col("n"), F.lit(k)) - F.col("__desc") + 1).cast("int")
    ).drop("__desc", "n")


def elimination_step(imp: DataFrame, group: Sequence[str], step: float, k: int,
                     feature: str = "feature", importance: str = "importance") -> DataFrame:
    """Features kept by one elimination step, with ``branch`` quantile or top_k.

    Rounds with ``n <= k`` have nothing to remove and give no row.
    """
    cut = with_threshold(imp, group, step, feature, importance)
    ranked = cut.select("*", F.row_number().over(
        _w(group).orderBy(F.desc(quoted(importance)), quoted(feature))).alias("__desc"))
    survivors = F.count_if(quoted(importance) > F.col("threshold")).over(_w(group))
    tagged = ranked.select("*", survivors.alias("__survivors"))
    use_cut = ((F.col("n").cast("double") * F.lit(1.0 - float(step)) > F.lit(float(k)))
               & (F.col("__survivors") >= k))
    branch = F.when(use_cut, F.lit("quantile")).otherwise(F.lit("top_k"))
    keep = F.when(use_cut, quoted(importance) > F.col("threshold")).otherwise(F.col("__desc") <= k)
    return (tagged.filter((F.col("n") > k) & keep)
            .withColumn("branch", branch)
            .drop("threshold", "__desc", "__survivors", "n"))


def rank_features(imp: DataFrame, group: Sequence[str],
                  feature: str = "feature", importance: str = "importance") -> DataFrame:
    """Add ``rank``: 1 for the highest importance, ties by name, without gaps."""
    order = _w(group).orderBy(F.desc(quoted(importance)), quoted(feature))
    return imp.withColumn("rank", F.row_number().over(order).cast("int"))


def last_round_ranked(log: DataFrame, run: str = "run_id", round_col: str = "round") -> DataFrame:
    """Features of every run's last round (largest round number), ranked."""
    last = log.withColumn("__last", F.max(quoted(round_col)).over(Window.partitionBy(quoted(run))))
    final = last.filter(quoted(round_col) == F.col("__last")).drop("__last")
    return rank_features(final, [run, round_col])


def best_round_features(round_metrics: DataFrame, importances: DataFrame,
                        metric: str = "test_areaUnderROC") -> DataFrame:
    """Ranked features of the round with the highest held-out metric of each logged run.

    Null and NaN metrics don't count, and ties go to the round with fewer features. If a run
    logged several rounds of that size, the last one counts. ``importances`` has one row per run,
    round and feature. Runs without a usable metric or without that round logged give no row.
    """
    best = (round_metrics.filter(F.col(metric).isNotNull() & ~F.isnan(metric)).groupBy("run_id")
            .agg(F.max(F.struct(F.col(metric), (-F.col("n_features")).alias("fewer"))).alias("b"))
            .select("run_id", (-F.col("b.fewer")).alias("n_features"), F.col(f"b.{metric}").alias(metric)))
    last = Window.partitionBy("run_id", "n_features")
    order = Window.partitionBy("run_id").orderBy(F.desc("importance"), "feature")
    return (importances.select("run_id", "n_features", "round", "feature", "importance")
            .join(best, ["run_id", "n_features"])
            .withColumn("last", F.max("round").over(last)).filter(F.col("round") == F.col("last"))
            .select("run_id", "n_features", metric, "feature", "importance",
                    F.row_number().over(order).cast("int").alias("rank")))
