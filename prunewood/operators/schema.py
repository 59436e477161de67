"""Candidate columns of the wide table and their preparation route.

The schema decides everything here; no row is read. Keys and the label are never
candidates. Strings are categories; integers, doubles, decimals and booleans are numbers.
Dates, timestamps and nested or binary types cannot be features and are rejected by name.

Forward selection routes columns by name: a string column is always ordinal-coded;
otherwise the first rule whose pattern occurs in the name (case-sensitive substring) wins.
A numeric column that matches no rule is not a forward-selection candidate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from prunewood.functions import quoted

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType, T.BooleanType)

# Name rules of forward selection, tested in this order: (substring, treatment).
NAME_RULES = (
    ("_nflag", "passthrough"),
    ("_amt", "median"),
    ("_nv", "median"),
    ("_rate", "median"),
    ("_qty", "zero"),
)
TREATMENT_ORDER = ("passthrough", "median", "zero", "ordinal")


@dataclass(frozen=True)
class Candidate:
    feature: str
    position: int
    kind: str  # "string" or "numeric"


def candidates(schema: T.StructType, keys: Sequence[str], label: str) -> list[Candidate]:
    """Candidate columns in table order, each a string or a numeric column."""
    reserved = {*keys, label}
    out = []
    for field in schema.fields:
        if field.name in reserved:
            continue
        if isinstance(field.dataType, T.StringType):
            kind = "string"
        elif isinstance(field.dataType, NUMERIC_TYPES):
            kind = "numeric"
        else:
            raise TypeError(
                f"column {field.name} has type {field.dataType.simpleString()}, "
                "which cannot be a feature")
        out.append(Candidate(field.name, len(out) + 1, kind))
    return out


def candidate_features(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """One row per candidate: feature, position (1-based, table order), kind."""
    rows = [(c.feature, c.position, c.kind) for c in candidates(df.schema, keys, label)]
    return _small_frame(df.sparkSession, rows, "feature string, position int, kind string")


def treatment(field: T.StructField) -> str:
    """Forward-selection treatment of one column: ordinal, a name rule, or dropped."""
    if isinstance(field.dataType, T.StringType):
        return "ordinal"
    for pattern, name in NAME_RULES:
        if pattern in field.name:
            return name
    return "dropped"


def routes(schema: T.StructType, keys: Sequence[str], label: str) -> dict[str, str]:
    """Treatment of every candidate, in table order."""
    fields = {f.name: f for f in schema.fields}
    return {c.feature: treatment(fields[c.feature]) for c in candidates(schema, keys, label)}


def routed_order(schema: T.StructType, keys: Sequence[str], label: str,
                 features: Sequence[str] | None = None) -> list[tuple[str, str]]:
    """Routed (feature, treatment) pairs grouped by treatment, each group in table order.

    This is the column order of the forward-selection feature vector: flags, then median
    fills, then zero fills, then ordinal codes. Dropped columns are left out.
    """
    r = routes(schema, keys, label)
    chosen = r if features is None else {f: r[f] for f in r if f in set(features)}
    return [(f, t) for t in TREATMENT_ORDER for f, tt in chosen.items() if tt == t]


def route_columns(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """One row per candidate: feature and treatment (passthrough, median, zero, ordinal,
    dropped)."""
    rows = list(routes(df.schema, keys, label).items())
    return _small_frame(df.sparkSession, rows, "feature string, treatment string")


def dropped_columns(df: DataFrame, keys: Sequence[str], label: str) -> list[str]:
    """Candidates that no routing rule takes; forward selection leaves them out."""
    return [f for f, t in routes(df.schema, keys, label).items() if t == "dropped"]


def project_selected(df: DataFrame, keys: Sequence[str], label: str,
                     features: Sequence[str]) -> DataFrame:
    """Keys, label and the chosen features for every row, values unchanged."""
    missing = [f for f in features if f not in set(df.columns)]
    if missing:
        raise ValueError(f"no such feature column(s): {', '.join(missing)}")
    return df.select(*[quoted(c) for c in [*keys, label, *features]])


def _small_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of schema-derived rows (one per column of a table)."""
    return spark.createDataFrame(rows, schema=schema)
