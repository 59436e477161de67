"""Readers for the wide labelled feature table.

Both readers return every stored row unchanged: copies, nulls, NaN and raw strings stay as
they are, because validation (``prunewood.operators.validation``) decides what is clean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from prunewood.sources.writers import list_names

DEFAULT_KEYS = ("epk_id", "report_dt")
DEFAULT_LABEL = "target"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_feature_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, listing nested unpartitioned folders recursively.

    The table's declared schema and column order are kept. Recursive listing is switched on
    for the read so that files in sub-folders of an unpartitioned table location count too.
    """
    return spark.read.option("recursiveFileLookup", "true").table(name)


def read_feature_parquet(
    spark: SparkSession,
    path: str,
    keys: Sequence[str] = DEFAULT_KEYS,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Read a Parquet feature table; keys first in the given order, then the label.

    The other columns follow in file order, then those that only sub-folder names hold
    (``report_dt=2023-12-31``). Without such names, files of nested folders count as well. A
    missing key or label column is an error that names it, raised from the schema before any
    row is read.
    """
    partitioned = any("=" in name for name in list_names(spark, path))
    df = spark.read.option("recursiveFileLookup", str(not partitioned).lower()).parquet(path)
    return require_columns(df, keys, label)


def require_columns(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Check that the keys and label exist; order them first."""
    present = set(df.columns)
    missing = [c for c in [*keys, label] if c not in present]
    if missing:
        raise ValueError(f"feature table lacks required column(s): {', '.join(missing)}")
    head = [*keys, label]
    rest = [c for c in df.columns if c not in set(head)]
    return df.select(*[df[f"`{c}`"] for c in head + rest])
