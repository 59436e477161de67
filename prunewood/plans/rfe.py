"""Recursive feature elimination.

Start with every candidate. Each round scores the features in play, records the round and
stops when ``n == k``; otherwise it applies one elimination step (the quantile cut while
``n * (1 - step) > k`` and the cut leaves at least ``k``, else the top ``k``), so the search
always ends on exactly ``k`` features, ties and all-zero importances included. Test metrics
are only reported; they never steer the search.

The loop takes the per-round scoring as a function, so the same search runs on forest
importances (``forest_rounds``) or on a model-free statistic (``statistic_rounds``).
"""

from __future__ import annotations

import logging
import time

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from prunewood.functions import quoted
from prunewood.operators import elimination, forest as forests, metrics, prep
from prunewood.operators.schema import candidates as list_candidates


LOG = logging.getLogger(__name__)

FEATURES_TOGETHER = 4


@dataclass
class Round:
    """One recorded round: its features, their importances and optional metrics."""

    features: list[str]
    importances: dict[str, float]
    metrics: dict[tuple[str, str], float | None] = field(default_factory=dict)
    make_model: Callable[[], PipelineModel] | None = field(default=None, repr=False, compare=False)

    @cached_property
    def model(self) -> PipelineModel | None:
        """The round's whole model, made when it is first asked for."""
        return self.make_model() if self.make_model else None


def next_features(spark: SparkSession, importances: dict[str, float], step: float, k: int) -> list[str]:
    """Features kept by one elimination step over a round's importances."""
    frame = forests.importance_frame(spark, importances).withColumn("__round", F.lit(0))
    kept = elimination.elimination_step(frame, ["__round"], step, k)
    chosen = {r["feature"] for r in kept.select("feature").collect()}
    return [f for f in importances if f in chosen]


def check_arguments(n: int, k: int, step: float) -> None:
    if not 1 <= k <= n:
        raise ValueError(f"cannot select {k} of {n} features")
    if not 0 <= step < 1:
        raise ValueError(f"step must be a fraction in [0, 1), got {step}")


def eliminate(spark: SparkSession, features: Sequence[str], score_round: Callable[[list[str]], Round],
              k: int = 1, step: float = 0.2) -> list[Round]:
    """Run the backward search; return every recorded round, the last one with ``k``."""
    current = list(features)
    check_arguments(len(current), k, step)
    rounds = []
    while True:
        record = score_round(current)
        rounds.append(record)
        if len(current) == k:
            return rounds
        current = next_features(spark, record.importances, step, k)


# ---------------------------------------------------------------- forest rounds

class ForestRounds:
    """Scores rounds with a weighted forest fitted on train, evaluated on train and test.

    Preparation is fitted once on the training rows (its statistics are per column, so
    they do not change between rounds); each round assembles its own features and fits a
    forest on the cached prepared rows.
    """

    def __init__(self, train: DataFrame, test: DataFrame, keys: Sequence[str], label: str,
                 features: Sequence[str], params: forests.ForestParams,
                 weight: str | None = "sample_weight"):
        self.keys, self.label, self.params, self.weight = list(keys), label, params, weight
        self.cuts: dict[str, np.ndarray] = {}  # by feature: the training rows are the same in every round
        self.prep = prep.fit_typed_prep(train, features)
        keep = [*self.keys, label]
        cols = self.prep.vector_columns(features)
        parts = forests.training_partitions(train.count())
        layout_train = forests.stable_layout(train, keys, parts)
        self.train = self.prep.model.transform(layout_train).select(
            *[quoted(c) for c in [*keep, *([weight] if weight else []), *cols]]).persist(StorageLevel.MEMORY_AND_DISK)
        self.test = self.prep.model.transform(forests.stable_layout(test, keys, parts)).select(
            *[quoted(c) for c in [*keep, *cols]]).persist(StorageLevel.MEMORY_AND_DISK)
        self.train.count()
        self.test.count()

    def __call__(self, features: list[str]) -> Round:
        started = time.time()
        assembler = prep.assembler(self.prep.vector_columns(features))
        assembled = assembler.transform(self.train)
        self.known = [self.cuts[f] for f in features] if self.cuts.keys() >= set(features) else None
        forest = self.fit(assembled)
        if forest.grown is not None:
            self.cuts |= zip(features, forest.grown.cuts)
        fitted = time.time()
        scored = []
        for name, rows in (("train", self.train), ("test", self.test)):
            out = forest.predict(assembler.transform(rows), [self.label])
            scored.append(out.select(F.lit(name).alias("set"), *self.outputs()))
        values = {(r["set"], r["metric"]): r["value"] for r in self.measure(scored[0].unionByName(scored[1]))}
        LOG.info("round of %d features: fit %.1f s, evaluation %.1f s", len(features),
                 fitted - started, time.time() - fitted)
        return Round(list(features), forest.importances(features), values,
                     lambda: PipelineModel(stages=[*self.prep.model.stages, assembler, forest.model]))

    def fit(self, assembled: DataFrame) -> forests.Fitted:
        """The round's forest, from rows with a feature vector."""
        return forests.grow_forest(assembled, self.params, self.label, weight=self.weight, cuts=self.known)

    def outputs(self) -> list[Column]:
        """What is kept of scored rows to measure the model."""
        return [quoted(self.label), forests.class1_score().alias("score"), F.col("prediction")]

    def measure(self, scored: DataFrame) -> list[Row]:
        """(set, metric, value) of a model's outputs on both sets; they are read once, as every reading scores all rows."""
        counts = metrics.score_counts(scored, ["set"], label=self.label).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return metrics.evaluate_counts(counts, ["set"]).collect()
        finally:
            counts.unpersist()

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def fit_typed_pipeline(train: DataFrame, features: Sequence[str],
                       params: forests.ForestParams = forests.ForestParams(), label: str = "target",
                       weight: str | None = "sample_weight") -> PipelineModel:
    """Typed preparation, assembly and a forest fitted on ``train``, as one pipeline.

    The result scores raw rows: it casts booleans, indexes strings, fills numbers and
    assembles the vector itself.
    """
    fitted = prep.fit_typed_prep(train, features)
    assembler = prep.assembler(fitted.vector_columns(features))
    vectors = assembler.transform(fitted.model.transform(train))
    model = forests.fit_forest(vectors, params, label, weight=weight)
    return PipelineModel(stages=[*fitted.model.stages, assembler, model])


def round_metric_rows(record: Round) -> list[tuple]:
    """The twelve (n_features, set, metric, value) rows of a recorded round."""
    return [(len(record.features), s, m, record.metrics.get((s, m)))
            for s in ("train", "test") for m in metrics.METRICS]


# ---------------------------------------------------------------- statistic rounds

def correlation_statistics(df: DataFrame, features: Sequence[str], label: str,
                           fills: dict[str, float]) -> dict[str, float]:
    """|Pearson correlation| of each filled feature with the label, rounded to 6 places.

    A constant column has no correlation and scores 0. An aggregate takes a few features at a time, because the
    code for many of them is too long to be compiled.
    """
    cols = [F.coalesce(prep.as_number(df, f), F.lit(fills[f])) for f in features]
    y = quoted(label).cast("double")
    # covariance over the two deviations, with a safe division: a constant column has none
    corr = [F.try_divide(F.covar_samp(c, y), F.stddev_samp(c) * F.stddev_samp(y)) for c in cols]
    row = [v for start in range(0, len(corr), FEATURES_TOGETHER)
           for v in df.agg(*[F.round(F.abs(r), 6) for r in corr[start:start + FEATURES_TOGETHER]]).first()]
    out = {}
    for i, f in enumerate(features):
        v = row[i]
        out[f] = 0.0 if v is None or v != v else float(v)
    return out


def statistic_rounds(statistics: dict[str, float]) -> Callable[[list[str]], Round]:
    """A round scorer that reads a fixed statistic per feature instead of fitting."""
    def score(features: list[str]) -> Round:
        return Round(list(features), {f: statistics[f] for f in features})
    return score


def rounds_frame(spark: SparkSession, rounds: Sequence[Round], value: str = "statistic") -> DataFrame:
    """One row per round and feature in play: round, n_features, feature, value."""
    rows = [(r, len(rec.features), f, float(rec.importances[f]))
            for r, rec in enumerate(rounds) for f in rec.features]
    return spark.createDataFrame(rows, f"round int, n_features int, feature string, {value} double")


def numeric_candidates(df: DataFrame, keys: Sequence[str], label: str) -> list[str]:
    return [c.feature for c in list_candidates(df.schema, keys, label) if c.kind == "numeric"]
