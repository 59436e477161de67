"""Validation of keys and labels of the wide labelled table.

Rows that are equal in every column (null equals null, NaN equals NaN) count once. Each
remaining distinct row gets at most one reason, tested in this order:

* ``null_key``      a key column is null;
* ``bad_label``     the label is null or not 0/1;
* ``repeated_key``  another distinct row with a non-null key has the same key.

Rows without a reason are the clean rows every selection job works on. Strings and dates
are compared as stored; nothing is trimmed, folded or corrected.

Plan: one aggregation removes copies (partial aggregation folds them before the shuffle),
one aggregation counts distinct rows per key, and a left join brings the count back. A key
held by a large share of rows stays one row in the count, and the join's skew handling
splits the large side, so no task has to hold a hot key's rows. Clean rows alone need a single
shuffle, of only the columns that are asked for: a key is clean when all its rows have one hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prunewood.functions import quoted

REASONS = ("null_key", "bad_label", "repeated_key")
FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType)


def _tag(distinct: DataFrame, columns: Sequence[str], keys: Sequence[str], label: str,
         extra: Sequence[str] = (), bad_label: Column | None = None) -> DataFrame:
    key_present = F.lit(True)
    for k in keys:
        key_present = key_present & quoted(k).isNotNull()
    # Counting over all distinct rows keeps this branch identical to the join's other side,
    # so both read one shuffle of the distinct rows; a null key never matches the join.
    counts = (
        distinct.groupBy(*[quoted(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("__key_rows"))
    )
    joined = distinct.join(counts, on=list(keys), how="left")
    if bad_label is None:
        bad_label = quoted(label).isNull() | ~quoted(label).isin(0, 1)
    reason = (
        F.when(~key_present, F.lit("null_key"))
        .when(bad_label, F.lit("bad_label"))
        .when(F.col("__key_rows") > 1, F.lit("repeated_key"))
    )
    return joined.select(*[quoted(c) for c in [*columns, *extra]], reason.alias("reason"))


def with_reason(df: DataFrame, keys: Sequence[str], label: str, bad_label: Column | None = None) -> DataFrame:
    """Distinct rows of ``df`` with a ``reason`` column, null for clean rows.

    ``bad_label`` says which rows have no usable label, for labels other than 0/1.
    """
    return _tag(df.distinct(), df.columns, keys, label, bad_label=bad_label)


def clean_rows(df: DataFrame, keys: Sequence[str], label: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The clean rows: distinct, non-null unique keys, label 0 or 1.

    Rows with the same key are told apart by a 64-bit hash of their other columns. Two different ones pass for copies
    once in ``2**64`` such pairs. With ``columns``, only these are returned besides the keys and the label, which takes
    less shuffling, and no sorting if they are numbers.
    """
    key_present = F.lit(True)
    for k in keys:
        key_present = key_present & quoted(k).isNotNull()
    values = {c: _one_zero(df, c) for c in df.columns if c not in keys}
    # a hash passes over nulls, so it is told where they are
    row = F.xxhash64(F.lit(0), *[part for v in values.values() for part in (v, v.isNull())])
    kept = [c for c in df.columns if columns is None or c in {*keys, label, *columns}]
    wanted = [c for c in kept if c not in keys]
    if all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in wanted):
        aggregates, found_value = [F.min(values[c]).alias(c) for c in wanted], {c: quoted(c) for c in wanted}
    else:  # rows have to be sorted by key, where one value for all columns is the fastest
        aggregates = [F.min(F.struct(*[values[c].alias(f"c{i}") for i, c in enumerate(wanted)])).alias("__values")]
        found_value = {c: F.col(f"__values.c{i}").alias(c) for i, c in enumerate(wanted)}
    found = df.filter(key_present).withColumn("__row", row).groupBy(*[quoted(k) for k in keys]).agg(
        F.min("__row").alias("__least"), F.max("__row").alias("__most"), *aggregates)
    clean = found.filter(F.col("__least") == F.col("__most")).select(*[found_value.get(c, quoted(c)) for c in kept])
    return clean.filter(quoted(label).isin(0, 1))


def _one_zero(df: DataFrame, name: str) -> Column:
    """The column with -0.0 as 0.0, as grouping has it."""
    kind = df.schema[name].dataType
    if not isinstance(kind, (T.FloatType, T.DoubleType)):
        return quoted(name)
    return F.when(quoted(name) == 0, F.lit(0.0).cast(kind)).otherwise(quoted(name))


def quarantined_rows(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """One row per distinct quarantined row: every input column unchanged, plus ``reason``."""
    return with_reason(df, keys, label).filter(F.col("reason").isNotNull())


@dataclass(frozen=True)
class Validated:
    """Where a validation run wrote its clean and quarantined rows, and what it found."""

    clean_path: str
    quarantine_path: str
    class_rows: dict[int, int]


def validate_to_tables(
    df: DataFrame, keys: Sequence[str], label: str, folder: str, bad_label: Column | None = None
) -> Validated:
    """Write the clean rows and the quarantined rows as two Parquet tables under ``folder``.

    Reasons are computed once and both tables are written from that one result. Fails when
    no clean row is left or, unless ``bad_label`` defines another kind of label, only one class remains. Later jobs read the written clean table,
    which cuts the lineage of validation out of every selection round.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    tagged = with_reason(df, keys, label, bad_label).persist(StorageLevel.DISK_ONLY)
    clean_path = f"{folder}/clean"
    quarantine_path = f"{folder}/quarantine"
    tagged.filter(F.col("reason").isNull()).select(*[quoted(c) for c in df.columns]).write.parquet(
        clean_path, mode="error")
    tagged.filter(F.col("reason").isNotNull()).select(
        *[quoted(c) for c in df.columns], "reason").write.parquet(quarantine_path, mode="error")
    tagged.unpersist()
    clean = spark.read.parquet(clean_path)
    if bad_label is not None:
        if clean.isEmpty():
            raise ValueError("validation left no clean row")
        return Validated(clean_path, quarantine_path, {})
    class_rows = {
        int(r[0]): int(r[1]) for r in clean.groupBy(quoted(label)).count().collect()
    }
    check_classes(class_rows)
    return Validated(clean_path, quarantine_path, class_rows)


def check_classes(class_rows: dict[int, int]) -> None:
    """Fail unless clean rows remain and both classes 0 and 1 are present."""
    total = sum(class_rows.values())
    if total == 0:
        raise ValueError("validation left no clean row")
    if set(class_rows) != {0, 1}:
        raise ValueError(f"clean rows hold only class(es) {sorted(class_rows)}; need 0 and 1")


def quarantine_summary(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Rows set aside per reason next to the clean rows, and the exact copies removed.

    One row per reason present among ``clean``, ``null_key``, ``bad_label`` and
    ``repeated_key``, and always one ``exact_copy`` row: stored rows beyond the first of each
    set of identical rows. The counts add up to the stored row count.
    """
    grouped = df.groupBy(*[quoted(c) for c in df.columns]).agg(
        (F.count(F.lit(1)) - 1).alias("__copies"))
    per_reason = (
        _tag(grouped, df.columns, keys, label, extra=["__copies"])
        .groupBy(F.coalesce(F.col("reason"), F.lit("clean")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("__copies").alias("copies"))
    )
    # per_reason has at most four rows; the copy count is one more entry of the same table
    folded = per_reason.agg(
        F.collect_list(F.struct("reason", F.col("rows").cast("bigint").alias("rows"))).alias("__r"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("__copies"),
    )
    listed = folded.select(F.explode(F.concat(
        "__r", F.array(F.struct(F.lit("exact_copy").alias("reason"), F.col("__copies").alias("rows"))),
    )).alias("__e"))
    return listed.select("__e.reason", "__e.rows")
