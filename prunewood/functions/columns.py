"""Small column expressions, all JVM-side so that they stay inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """A column reference that is safe for names with dots or spaces."""
    return F.col(f"`{name}`")


def row_hash(salt: str, keys: Sequence[str]) -> Column:
    """A seeded 64-bit hash of the row key.

    It depends only on the salt and the key values, never on partitioning or task order, so
    every split built from it is repeatable and can be recomputed instead of cached. Use a
    different salt for every independent draw (holdout tiles, folds, subsample).
    """
    return F.xxhash64(F.lit(salt), *[quoted(k) for k in keys])


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, and 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")),
                      F.lit(0.0))
