"""Preparation for rolling training periods, from statistics kept per month.

Each month's rows are read once. What is kept of them is one quantile sketch per numeric column and
the count of every string value. Sketches and counts merge, so the fill values and string indexes
of any period come from its months' statistics, without reading old rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prunewood.functions import quoted
from prunewood.operators import prep, schema
from prunewood.sources.writers import list_names

SKETCH_SIZE = 16_384  # a rank error of about 0.0004 of a period's values; shorter columns are kept whole

NUMBERS = "month date, column string, n bigint, sketch binary"
STRINGS = "month date, column string, value string, n bigint"


def number_statistics(rows: DataFrame, date: str, numbers: Sequence[str]) -> DataFrame:
    """(month, column, n, sketch): how many values a column has in a month, and their quantiles."""
    values = [prep.as_number(rows, c) for c in numbers]
    wide = rows.groupBy(F.trunc(quoted(date), "month").alias("month")).agg(*[
        F.struct(F.lit(c).alias("column"), F.count(v).alias("n"), F.kll_sketch_agg_double(v, SKETCH_SIZE).alias("sketch"))
        .alias(f"c{i}") for i, (c, v) in enumerate(zip(numbers, values))])
    return wide.select("month", F.explode(F.array(*[f"c{i}" for i in range(len(numbers))])).alias("s")).select("month", "s.*")


def string_statistics(rows: DataFrame, date: str, strings: Sequence[str]) -> DataFrame:
    """(month, column, value, n) for every string value of a month, and a null value where a column is missing."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), quoted(c).alias("value")) for c in strings]))
    return (rows.select(F.trunc(quoted(date), "month").alias("month"), pairs.alias("e"))
            .groupBy("month", "e.column", "e.value").agg(F.count("*").alias("n")))


def stored_months(spark: SparkSession, folder: str) -> set[str]:
    """The months whose statistics are complete, as their first days."""
    return {name.split("=")[1] for name in list_names(spark, f"{folder.rstrip('/')}/strings") if name.startswith("stored=")}


def add_months(rows: DataFrame, folder: str, keys: Sequence[str], date: str, label: str) -> list[str]:
    """Store the statistics of the months of ``rows`` that have none yet; return these months.

    Only rows of new months are read beyond their date. A month is complete once its string counts
    are stored, which happens last; a run that stopped before that stores the month again.
    """
    spark, folder = rows.sparkSession, folder.rstrip("/")
    months = {str(r[0]) for r in rows.select(F.trunc(quoted(date), "month")).distinct().collect() if r[0]}
    new = sorted(months - stored_months(spark, folder))
    if not new:
        return []
    wanted = F.greatest(*[F.lit(False), F.lit(False), *[
        (quoted(date) >= F.lit(m).cast("date")) & (quoted(date) < F.add_months(F.lit(m).cast("date"), 1)) for m in new]])
    found = schema.candidates(rows.schema, keys, label)
    part = rows.filter(wanted).withColumn("stored", F.trunc(quoted(date), "month"))
    for name, statistics in (("numbers", number_statistics(part, date, [c.feature for c in found if c.kind == "numeric"])),
                             ("strings", string_statistics(part, date, [c.feature for c in found if c.kind == "string"]))):
        (statistics.withColumn("stored", F.col("month").cast("string")).repartition("stored")
         .write.option("partitionOverwriteMode", "dynamic").partitionBy("stored").parquet(f"{folder}/{name}", mode="overwrite"))
    return new


def period_preparation(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Fill values and string indexes of the period that ends with each stored month.

    Returns month, column, n_values (neither null nor NaN), fill_value (an approximate median that
    is one of the values; 0 without values; null for strings) and labels (string values, most
    frequent first, ties in code-point order; null for numbers).
    """
    stored = {name: spark.read.schema(kind).parquet(f"{folder.rstrip('/')}/{name}")
              for name, kind in (("numbers", NUMBERS), ("strings", STRINGS))}
    ends = F.broadcast(stored["strings"].select(F.col("month").alias("end")).distinct())  # one row per month

    def periods(statistics: DataFrame) -> DataFrame:
        later = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i)))
        return statistics.withColumn("end", later).join(ends, "end", "left_semi")

    middle = F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))
    numbers = (periods(stored["numbers"]).groupBy("end", "column")
               .agg(F.sum("n").alias("n"), F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("sketch")), SKETCH_SIZE).alias("sketch"))
               .select(F.col("end").alias("month"), "column", F.col("n").alias("n_values"),
                       F.when(F.col("n") > 0, middle).otherwise(0.0).alias("fill_value"),
                       F.lit(None).cast("array<string>").alias("labels")))
    values = periods(stored["strings"]).groupBy("end", "column", "value").agg(F.sum("n").alias("n"))
    present = F.col("value").isNotNull()
    ordered = F.array_sort(F.collect_list(F.when(present, F.struct((-F.col("n")).alias("n"), "value"))))
    strings = values.groupBy("end", "column").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("n_values"), ordered.alias("ordered")).select(
        F.col("end").alias("month"), "column", "n_values", F.lit(None).cast("double").alias("fill_value"),
        F.col("ordered.value").alias("labels"))
    return numbers.unionByName(strings)
