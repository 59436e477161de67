"""Balanced class weights, ``N / (2 * N_class)``, learned from training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prunewood.functions import quoted


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """One row per class: ``rows`` and ``weight = N / (2 * rows)`` over the training rows."""
    per_class = train.groupBy(quoted(label)).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per_class.select(
        quoted(label), "rows", (total / (F.lit(2.0) * F.col("rows"))).alias("weight")
    )


def weight_values(train: DataFrame, label: str) -> dict[int, float]:
    """The two class weights as driver values; a two-row aggregate."""
    weights = {int(r[0]): float(r[2]) for r in class_weights(train, label).collect()}
    if set(weights) != {0, 1}:
        raise ValueError(f"training rows hold class(es) {sorted(weights)}; need 0 and 1")
    return weights


def with_sample_weight(train: DataFrame, label: str, weights: dict[int, float],
                       column: str = "sample_weight") -> DataFrame:
    """Give each training row its class's weight."""
    return train.withColumn(
        column,
        F.when(quoted(label) == 0, F.lit(weights[0])).otherwise(F.lit(weights[1])),
    )


def fold_class_weights(folds: DataFrame, label: str, fold: str = "fold") -> DataFrame:
    """Balanced weights of every fold's training rows, the rows outside that fold.

    One small aggregate of rows per fold and class gives them all: the training rows of fold
    ``f`` in class ``c`` are the class total minus the fold's own rows of that class.
    """
    lab = quoted(label)
    per_fold = folds.groupBy(quoted(fold)).agg(
        F.count_if(lab == 0).alias("__in0"), F.count_if(lab == 1).alias("__in1"))
    everything = Window.partitionBy()
    out = per_fold.select(
        F.col(fold).cast("int").alias(fold),
        (F.sum("__in0").over(everything) - F.col("__in0")).alias("__rows0"),
        (F.sum("__in1").over(everything) - F.col("__in1")).alias("__rows1"),
    ).withColumn("__m", F.col("__rows0") + F.col("__rows1"))
    long = out.select(
        fold, "__m",
        F.explode(F.array(
            F.struct(F.lit(0).alias(label), F.col("__rows0").alias("rows")),
            F.struct(F.lit(1).alias(label), F.col("__rows1").alias("rows")),
        )).alias("__c"),
    )
    return long.select(
        fold,
        F.col(f"__c.{label}").cast("int").alias(label),
        F.col("__c.rows").cast("bigint").alias("rows"),
        (F.col("__m") / (F.lit(2.0) * F.col("__c.rows"))).alias("weight"),
    ).orderBy(fold, label)
