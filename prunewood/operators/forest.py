"""Random forests: fitting, scoring, importances and a per-tree summary.

Forests are grown by ``prunewood.operators.level_forest``, distributed over the training rows, and become MLlib models.
A forest depends on the row layout as well as on its seed, so training rows are first
hash-partitioned by key into a fixed number of partitions and sorted within them: the same
seed and input then give the same forest however the input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prunewood.functions import quoted
from prunewood.operators import level_forest


@dataclass(frozen=True)
class ForestParams:
    """Forest settings; the defaults are those of recursive elimination."""

    num_trees: int = 200
    max_depth: int = 7
    max_bins: int = 128
    min_instances_per_node: int = 5
    seed: int = 42
    impurity: str = "gini"
    max_memory_mb: int = 1024
    cache_node_ids: bool = True


# Forward selection's class-balanced forest: 100 trees, 5 rows per leaf, no depth limit
# beyond MLlib's maximum of 30.
BALANCED = ForestParams(num_trees=100, max_depth=30, max_bins=32, min_instances_per_node=5,
                        max_memory_mb=1024)


# A forest without a depth limit grows with its training rows, and the Spark driver holds it.
MAX_BALANCED_ROWS = 200_000

MAX_LEVELS = 10   # a level doubles what is counted, so rows that need several tasks have no more levels
MAX_CLASSES = 100

ROWS_PER_TRAINING_PARTITION = 25_000
FEW_PARTITIONS = 64
MAX_ROWS_PER_PARTITION = 1_000_000


def training_partitions(rows: int) -> int:
    """Partitions for forest training, from the number of rows alone.

    A forest depends on how its rows are laid out, so the count must not follow the cluster.
    Each tree level merges one block of split statistics per partition: up to ``FEW_PARTITIONS``
    there is one per 25,000 rows, and beyond that only as many as keep partitions in memory.
    """
    few = min(FEW_PARTITIONS, -(-rows // ROWS_PER_TRAINING_PARTITION))
    return max(1, few, -(-rows // MAX_ROWS_PER_PARTITION))


def stable_layout(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by key into a fixed count and sort within each partition."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ks = [quoted(k) for k in keys]
    return df.repartition(n, *ks).sortWithinPartitions(*ks)


def forest(params: ForestParams, label: str = "target", features: str = "features",
           weight: str | None = "sample_weight") -> RandomForestClassifier:
    """An unfitted forest with the given settings."""
    rf = RandomForestClassifier(
        featuresCol=features, labelCol=label, predictionCol="prediction",
        probabilityCol="probability", rawPredictionCol="rawPrediction",
        numTrees=params.num_trees, maxDepth=params.max_depth, maxBins=params.max_bins,
        minInstancesPerNode=params.min_instances_per_node, impurity=params.impurity,
        seed=params.seed, maxMemoryInMB=params.max_memory_mb, bootstrap=True,
        featureSubsetStrategy="auto", cacheNodeIds=params.cache_node_ids, checkpointInterval=10)
    if weight:
        rf.setWeightCol(weight)
    return rf


class Fitted:
    """A fitted forest: its importances and predictions, and the MLlib model, which is made when it is asked for."""

    def __init__(self, estimator, model=None, grown: level_forest.Forest | None = None, spark: SparkSession | None = None):
        self.estimator, self._model, self.grown, self.spark = estimator, model, grown, spark

    @property
    def model(self):
        if self._model is None:
            kind = RandomForestClassificationModel if self.grown.target.weights else RandomForestRegressionModel
            self._model = kind.load(level_forest.stored(self.spark, self.estimator, self.grown))
        return self._model

    def importances(self, features: Sequence[str]) -> dict[str, float]:
        if self.grown is None:
            return importances(self.model, features)
        return dict(zip(features, self.grown.importances()))

    def predict(self, vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` and the prediction columns of the model."""
        if self.grown is not None:
            return self.grown.predict(vectors, list(keep))
        return self.model.transform(vectors)


def grow_forest(prepared: DataFrame, params: ForestParams = ForestParams(), label: str = "target",
                features: str = "features", weight: str | None = "sample_weight", cuts: list | None = None) -> Fitted:
    """Fit a forest on prepared rows holding a vector column and, optionally, weights.

    Forests are grown by ``prunewood.operators.level_forest``. MLlib's own fit, which keeps a number per row and tree, takes
    those without a bound on their depth when one task can't have all rows, and rows whose weight doesn't follow from their
    class. ``cuts`` are those that an earlier forest found for the same rows and features.
    """
    estimator = forest(params, label, features, weight)
    if params.max_bins > 256 or params.impurity != "gini":
        return Fitted(estimator, estimator.fit(prepared))
    w = quoted(weight) if weight else F.lit(1.0)
    # one row per class
    classes = prepared.groupBy(quoted(label).cast("double")).agg(
        F.min(w), F.max(w), F.count("*"), F.max(F.size(vector_to_array(features)))).limit(MAX_CLASSES + 1).collect()
    usual = all(c is not None and 0 <= c < MAX_CLASSES and c == int(c) and low == high for c, low, high, _, _ in classes)
    deep = params.max_depth > MAX_LEVELS and not level_forest.fits_whole(sum(r[3] for r in classes), max((r[4] for r in classes), default=0))
    if not classes or not usual or deep:
        return Fitted(estimator, estimator.fit(prepared))
    known = {int(r[0]): float(r[1]) for r in classes}
    target = level_forest.Target(tuple(known.get(c, 1.0) for c in range(max(2, max(known) + 1))))
    return Fitted(estimator, None, _grow(prepared, label, features, target, params, cuts), prepared.sparkSession)


def _grow(prepared: DataFrame, label: str, features: str, target: level_forest.Target, p: ForestParams,
          cuts: list | None = None) -> level_forest.Forest:
    return level_forest.grow(prepared, label, features, target, p.num_trees, p.max_depth, p.max_bins,
                             p.min_instances_per_node, p.seed, cuts)


def grow_regression(prepared: DataFrame, params: ForestParams, label: str, features: str = "features",
                    cuts: list | None = None) -> Fitted:
    """Fit an unweighted regression forest on prepared rows."""
    estimator = RandomForestRegressor(
        featuresCol=features, labelCol=label, numTrees=params.num_trees, maxDepth=params.max_depth, maxBins=params.max_bins,
        minInstancesPerNode=params.min_instances_per_node, seed=params.seed, maxMemoryInMB=params.max_memory_mb,
        cacheNodeIds=params.cache_node_ids)
    if params.max_depth > MAX_LEVELS or params.max_bins > 256:
        return Fitted(estimator, estimator.fit(prepared))
    grown = _grow(prepared, label, features, level_forest.Target(None), params, cuts)
    return Fitted(estimator, None, grown, prepared.sparkSession)


def fit_forest(prepared: DataFrame, params: ForestParams = ForestParams(), label: str = "target",
               features: str = "features", weight: str | None = "sample_weight"
               ) -> RandomForestClassificationModel:
    """The MLlib model of ``grow_forest``."""
    return grow_forest(prepared, params, label, features, weight).model


def tree_summary(spark: SparkSession, model: RandomForestClassificationModel | Fitted) -> DataFrame:
    """One row per tree: tree (0-based), depth, nodes."""
    if isinstance(model, Fitted) and model.grown is not None:
        shapes = model.grown.shapes()
    else:
        shapes = [(t.depth, t.numNodes) for t in (model.model if isinstance(model, Fitted) else model).trees]
    rows = [(i, int(depth), int(nodes)) for i, (depth, nodes) in enumerate(shapes)]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int")


def importances(model: RandomForestClassificationModel, features: Sequence[str]) -> dict[str, float]:
    """Impurity importance per original feature name; sums to 1, or all 0 without splits."""
    values = model.featureImportances.toArray()
    return {f: float(v) for f, v in zip(features, values)}


def importance_frame(spark: SparkSession, values: dict[str, float]) -> DataFrame:
    return spark.createDataFrame([(f, float(v)) for f, v in values.items()],
                                 "feature string, importance double")


def scored_rows(scored: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Raw votes, probabilities and the prediction of a transformed frame, as arrays."""
    return scored.select(*[quoted(k) for k in keep],
                         vector_to_array("rawPrediction").alias("raw"),
                         vector_to_array("probability").alias("probability"),
                         F.col("prediction"))


def class1_score(col: str = "probability"):
    """The class-1 probability of a forest's output, the score for curve areas."""
    return vector_to_array(F.col(col)).getItem(1)
