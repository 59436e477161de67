"""Feature preparation: category codes, missing-value fills and feature vectors.

Two preparation paths exist, and they differ on purpose:

* **typed** (recursive elimination): strings get a frequency index, numbers an approximate
  median fill, booleans count as 0/1; the forest sees categories as categories. Built from
  MLlib stages so that the saved model prepares raw rows itself.
* **named** (forward selection): columns are routed by name; flags pass through (null as
  0), money and ratio columns get the exact median, counts get 0, strings an ordinal code
  with -1 for unseen and -2 for missing values. The forest sees codes as ordered numbers.

Whatever is learned is learned from fit rows only and applied unchanged to other rows.
Null and NaN are both missing and never counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prunewood.functions import quoted
from prunewood.session import run_dir

INDEX_SUFFIX = "__index"
FILL_SUFFIX = "__fill"
NUMBER_SUFFIX = "__number"
CODE_SUFFIX = "__code"

# Fitted preparations carry their string values in the model, so their number is bounded.
MAX_LABELS = 100_000


# ---------------------------------------------------------------- missing values

def _field(df: DataFrame, name: str) -> T.StructField:
    return df.schema[name]


def as_number(df: DataFrame, name: str) -> Column:
    """A numeric column as double with NaN turned into null; booleans count as 0/1."""
    c = quoted(name)
    dtype = _field(df, name).dataType
    if isinstance(dtype, T.BooleanType):
        c = c.cast("int")
    c = c.cast("double")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
    return c


def is_missing(df: DataFrame, name: str) -> Column:
    """True where a value is null, or NaN for a floating column."""
    c = quoted(name)
    if isinstance(_field(df, name).dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Missing values per column, from one aggregate."""
    if not cols:
        return {}
    row = df.agg(*[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return {c: int(row[i]) for i, c in enumerate(cols)}


def fill_report(apply: DataFrame, fills: dict[str, float]) -> DataFrame:
    """One row per column: column, fill_value, missing_rows among ``apply``'s rows."""
    cols = list(fills)
    missing = missing_counts(apply, cols)
    rows = [(c, float(fills[c]), missing[c]) for c in cols]
    return apply.sparkSession.createDataFrame(
        rows, "column string, fill_value double, missing_rows bigint")


# ---------------------------------------------------------------- medians

def approx_medians(fit: DataFrame, cols: Sequence[str], relative_error: float = 0.001) -> dict[str, float]:
    """Approximate medians that are observed values, within the given rank error.

    One pass of ``approxQuantile`` over all columns; null and NaN are skipped. A column with
    no value fills with 0.
    """
    if not cols:
        return {}
    numbers = fit.select(*[as_number(fit, c).alias(f"v{i}") for i, c in enumerate(cols)])
    qs = numbers.approxQuantile([f"v{i}" for i in range(len(cols))], [0.5], relative_error)
    return {c: (float(q[0]) if q else 0.0) for c, q in zip(cols, qs)}


class _Target:
    """One middle rank of one column, and the values between which it is known to lie."""

    def __init__(self, column: int, rank: int, size: int):
        self.column, self.rank, self.size = column, rank, size
        self.low = self.high = None
        self.value = None

    def inside(self) -> Column:
        c = F.col(f"v{self.column}")
        cond = c.isNotNull()
        if self.low is not None:
            cond = cond & (c > self.low)
        if self.high is not None:
            cond = cond & (c < self.high)
        return cond

    def narrow(self, lo: float, hi: float, below: int, at_lo: int, between: int, at_hi: int) -> None:
        """Go on with the part that holds the rank. A rank on ``lo`` or ``hi`` is settled, and
        every other part leaves at least one of the two out, so each pass makes progress."""
        if self.rank < below:
            self.high, self.size = lo, below
        elif self.rank < below + at_lo:
            self.value = lo
        elif self.rank < below + at_lo + between:
            self.low, self.high, self.size, self.rank = lo, hi, between, self.rank - below - at_lo
        elif self.rank < below + at_lo + between + at_hi:
            self.value = hi
        else:
            left = below + at_lo + between + at_hi
            self.low, self.size, self.rank = hi, self.size - left, self.rank - left


def exact_medians(
    fit: DataFrame,
    cols: Sequence[str],
    sketch: int = 2000,
    collect_limit: int = 20000,
) -> dict[str, float]:
    """Exact medians, the mean of the two middle values for an even count.

    No task holds a whole column. Each middle rank is bracketed by an approximate quantile
    pair, one aggregate counts the values below, at its ends and between, and the bracket is
    narrowed until an end is the median or at most ``collect_limit`` values lie between, which
    are then collected and indexed. Quantiles come from sketches of about three times ``sketch`` values each, which
    one task merges quickly however many partitions there are. Each narrowing divides the bracket by about
    ``sketch / 10``, so a column of ``10**8`` values needs two rounds. All columns share every pass. A column with no
    value fills with 0.
    """
    if not cols:
        return {}
    # several passes read the same numbers; keep them rather than recompute the input
    values = fit.select(*[as_number(fit, c).alias(f"v{i}") for i, c in enumerate(cols)]).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        return _exact_medians(values, cols, sketch, collect_limit)
    finally:
        values.unpersist()


def _same_part(targets: Sequence[_Target]) -> list[list[_Target]]:
    """Ranks that lie between the same values of a column, together: mostly the two middle ones of an even count."""
    parts: dict[tuple, list[_Target]] = {}
    for t in targets:
        parts.setdefault((t.column, t.low, t.high), []).append(t)
    return [sorted(ts, key=lambda t: t.rank) for ts in parts.values()]


def _exact_medians(values: DataFrame, cols: Sequence[str], sketch: int, collect_limit: int) -> dict[str, float]:
    counts_row = values.agg(*[F.count(f"v{i}") for i in range(len(cols))]).first()
    targets = []
    for i in range(len(cols)):
        m = int(counts_row[i])
        targets += [_Target(i, r, m) for r in sorted({(m - 1) // 2, m // 2}) if m > 0]
    pending = list(targets)
    delta = 5.0 / sketch  # about three times the error of a sketch's ranks
    while pending:
        small = [t for t in pending if t.size <= collect_limit]
        large = [t for t in pending if t.size > collect_limit]
        if small:
            shared = _same_part(small)
            row = values.agg(*[
                F.sort_array(F.collect_list(F.when(ts[0].inside(), F.col(f"v{ts[0].column}"))))
                for ts in shared
            ]).first()
            for found, ts in zip(row, shared):
                for t in ts:
                    t.value = float(found[t.rank])
        if large:
            shared = _same_part(large)
            qrow = values.agg(*[
                F.kll_sketch_get_quantile_double(
                    F.kll_sketch_agg_double(F.when(ts[0].inside(), F.col(f"v{ts[0].column}")), sketch),
                    F.array(F.lit(max(0.0, ts[0].rank / ts[0].size - delta)), F.lit(min(1.0, (ts[-1].rank + 1) / ts[0].size + delta))))
                for ts in shared
            ]).first()
            brackets = [(float(q[0]), float(q[1])) for q in qrow]
            crow = values.agg(*[
                F.struct(*[F.count_if(t.inside() & part) for part in (
                    F.col(f"v{t.column}") < lo, F.col(f"v{t.column}") == lo,
                    (F.col(f"v{t.column}") > lo) & (F.col(f"v{t.column}") < hi),
                    (F.col(f"v{t.column}") == hi) & F.lit(lo < hi))])
                for (t, *_), (lo, hi) in zip(shared, brackets)
            ]).first()
            for ts, (lo, hi), c in zip(shared, brackets, crow):
                for t in ts:
                    t.narrow(lo, hi, *map(int, c))
        pending = [t for t in pending if t.value is None]
    medians = {c: 0.0 for c in cols}
    for i, c in enumerate(cols):
        picked = [t.value for t in targets if t.column == i]
        if picked:
            medians[c] = sum(picked) / len(picked)
    return medians


# ---------------------------------------------------------------- categories

def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value) pairs of the given string columns; nulls included."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), quoted(c).alias("value")) for c in cols
    ])).alias("e")).select("e.column", "e.value")


def _places(values: DataFrame, *order: Column) -> DataFrame:
    """Add ``place``, each value's 0-based place within its column, and ``m``, the column's values.

    A distributed sort puts the values in order. The sorted rows are written, so that their
    partitions stay as they are, and numbered there; a table of one row per column and
    partition then says how many values lie in the partitions before.
    """
    path = run_dir(values.sparkSession, "sorted-values")
    (values.repartitionByRange(F.col("column"), *order).sortWithinPartitions(F.col("column"), *order)
     .withColumn("__id", F.monotonically_increasing_id()).write.parquet(path))
    rows = values.sparkSession.read.parquet(path).withColumn("__part", F.shiftright("__id", 33))
    column = Window.partitionBy("column")
    before = column.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("column", "__part").agg(F.min("__id").alias("__first"), F.count("*").alias("__n")).select(
        "column", "__part", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
        F.sum("__n").over(column).alias("m"))
    return rows.join(F.broadcast(starts), ["column", "__part"]).withColumn(
        "place", (F.col("__before") + F.col("__id") - F.col("__first")).cast("int"))


def frequency_index(fit: DataFrame, apply: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency index of each string column, learned on ``fit``, listed for ``apply``.

    Distinct non-null fit values rank by count descending, ties by value ascending in
    code-point order; rank ``r`` is index ``r``. Null and values absent from the fit rows
    get ``m``, the number of distinct non-null fit values. Output: one row per column and
    distinct value of ``apply`` plus one null row per column: column, value, index.
    """
    counts = (_long_values(fit, cols).filter(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    ranked = _places(counts, F.desc("n"), F.asc("value")).select("column", "value", F.col("place").alias("index"), "m")
    return _listing(apply, cols, ranked, "index", unseen=None, missing=None)


def ordinal_codes(fit: DataFrame, apply: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ordinal code of each string column, learned on ``fit``, listed for ``apply``.

    Distinct non-null fit values sorted by code point get 0..m-1; a value absent from the
    fit rows gets -1 and null always -2. Output: column, value, code.
    """
    distinct = _long_values(fit, cols).filter(F.col("value").isNotNull()).distinct()
    ranked = _places(distinct, F.asc("value")).select("column", "value", F.col("place").alias("code"), "m")
    return _listing(apply, cols, ranked, "code", unseen=-1, missing=-2)


def _listing(apply, cols, ranked, name, unseen, missing) -> DataFrame:
    values = _long_values(apply, cols).filter(F.col("value").isNotNull()).distinct()
    nulls = apply.sparkSession.createDataFrame([(c, None) for c in cols], "column string, value string")
    listed = values.unionByName(nulls)
    sizes = ranked.groupBy("column").agg(F.max("m").alias("__m"))
    joined = listed.join(ranked.drop("m"), on=["column", "value"], how="left").join(
        sizes, on="column", how="left")
    m = F.coalesce(F.col("__m"), F.lit(0)).cast("int")
    fallback_unseen = m if unseen is None else F.lit(unseen)
    fallback_missing = m if missing is None else F.lit(missing)
    code = (F.when(F.col("value").isNull(), fallback_missing)
            .when(F.col(name).isNull(), fallback_unseen)
            .otherwise(F.col(name))).cast("int")
    return joined.select("column", "value", code.alias(name))


def distinct_value_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Distinct non-null values per string column, from one aggregate of (column, value)."""
    if not cols:
        return {}
    rows = (_long_values(df, cols).filter(F.col("value").isNotNull()).distinct()
            .groupBy("column").count().collect())
    found = {r[0]: int(r[1]) for r in rows}
    return {c: found.get(c, 0) for c in cols}


def max_bins_check(df: DataFrame, cols: Sequence[str], max_bins: int = 128) -> DataFrame:
    """One row per string column: distinct_values, needed_bins (one more, for null and
    unseen) and whether that fits in ``max_bins``."""
    counts = distinct_value_counts(df, cols)
    rows = [(c, counts[c], counts[c] + 1, counts[c] + 1 <= max_bins) for c in cols]
    return df.sparkSession.createDataFrame(
        rows, "column string, distinct_values bigint, needed_bins bigint, ok boolean")


def require_bins(df: DataFrame, cols: Sequence[str], max_bins: int) -> None:
    """Stop before any fit when a string column has too many values for the bin limit."""
    counts = distinct_value_counts(df, cols)
    bad = [f"{c} ({counts[c] + 1} bins)" for c in cols if counts[c] + 1 > max_bins]
    if bad:
        raise ValueError(f"string feature(s) need more than {max_bins} bins: {', '.join(bad)}")


def require_labels(fit: DataFrame, cols: Sequence[str], limit: int = MAX_LABELS) -> None:
    """Stop before string values are brought together when a column has too many of them.

    The counts are estimates with a relative error of about 5 %, from one aggregate.
    """
    if not cols:
        return
    counts = fit.agg(*[F.approx_count_distinct(quoted(c)) for c in cols]).first()
    bad = [f"{c} (about {n} values)" for c, n in zip(cols, counts) if n > limit]
    if bad:
        raise ValueError(f"string feature(s) with more than {limit} values: {', '.join(bad)}")


# ---------------------------------------------------------------- vectors

def checked_value(name: str, value: Column) -> Column:
    """The value as double; a null or NaN stops the job naming the column."""
    v = value.cast("double")
    return F.when(v.isNull() | F.isnan(v),
                  F.raise_error(F.lit(f"missing value in feature column {name}"))).otherwise(v)


def assemble_array(df: DataFrame, cols: Sequence[str], output: str = "features") -> Column:
    """Pack columns into one array of doubles in list order; a missing value is an error."""
    return F.array(*[checked_value(c, quoted(c)) for c in cols]).alias(output)


def assembler(cols: Sequence[str], output: str = "features") -> VectorAssembler:
    """The MLlib vector assembler used in front of a forest; nulls are an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="error")


# ---------------------------------------------------------------- typed preparation

def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class TypedPrep:
    """Preparation of recursive elimination, fitted once per training set.

    ``model`` holds the fitted stages (number casts, fills for all-missing columns, the
    frequency indexer and the median imputer); ``prepared[c]`` names the column that feeds
    the vector for candidate ``c``.
    """

    def __init__(self, model: PipelineModel, prepared: dict[str, str]):
        self.model = model
        self.prepared = prepared

    def vector_columns(self, features: Sequence[str]) -> list[str]:
        return [self.prepared[f] for f in features]


def fit_typed_prep(fit: DataFrame, features: Sequence[str], relative_error: float = 0.001) -> TypedPrep:
    """Fit the typed preparation on ``fit`` for the given candidates.

    Booleans become 0/1 integers first. A numeric column with no value in the fit rows is
    filled with 0 instead of failing the imputer.
    """
    fit = fit.select(*[quoted(f) for f in features]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_typed_prep(fit, features, relative_error)
    finally:
        fit.unpersist()


def _fit_typed_prep(fit: DataFrame, features: Sequence[str], relative_error: float) -> TypedPrep:
    schema = fit.schema
    strings = [f for f in features if isinstance(schema[f].dataType, T.StringType)]
    numbers = [f for f in features if f not in set(strings)]
    require_labels(fit, strings)
    casts = []
    number_inputs = {}
    for f in numbers:
        if isinstance(schema[f].dataType, T.BooleanType):
            casts.append(f"CAST({_sql_name(f)} AS INT) AS {_sql_name(f + NUMBER_SUFFIX)}")
            number_inputs[f] = f + NUMBER_SUFFIX
        else:
            number_inputs[f] = f
    present = fit.agg(*[
        F.count(as_number(fit, f)).alias(f"p{i}") for i, f in enumerate(numbers)
    ]).first() if numbers else []
    empty = [f for i, f in enumerate(numbers) if int(present[i]) == 0]
    for f in empty:
        src = _sql_name(number_inputs[f])
        casts.append(f"COALESCE(NANVL(CAST({src} AS DOUBLE), 0D), 0D) AS {_sql_name(f + FILL_SUFFIX)}")
    stages = []
    if casts:
        stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(casts)} FROM __THIS__"))
    if strings:
        stages.append(StringIndexer(
            inputCols=strings, outputCols=[f + INDEX_SUFFIX for f in strings],
            stringOrderType="frequencyDesc", handleInvalid="keep"))
    imputed = [f for f in numbers if f not in set(empty)]
    if imputed:
        stages.append(Imputer(
            inputCols=[number_inputs[f] for f in imputed],
            outputCols=[f + FILL_SUFFIX for f in imputed],
            strategy="median", relativeError=relative_error))
    model = Pipeline(stages=stages).fit(fit)
    prepared = {f: (f + INDEX_SUFFIX if f in set(strings) else f + FILL_SUFFIX) for f in features}
    return TypedPrep(model, prepared)


def typed_fill_values(prep: TypedPrep) -> dict[str, float]:
    """Fill value of every numeric candidate of a fitted typed preparation."""
    fills = {}
    for stage in prep.model.stages:
        if hasattr(stage, "surrogateDF"):
            row = stage.surrogateDF.first()
            for src, out in zip(stage.getInputCols(), stage.getOutputCols()):
                fills[out[: -len(FILL_SUFFIX)]] = float(row[src])
    for f, col in prep.prepared.items():
        if col.endswith(FILL_SUFFIX) and f not in fills:
            fills[f] = 0.0
    return fills


# ---------------------------------------------------------------- named preparation

class NamedPrep:
    """Preparation of forward selection, fitted on one training set.

    ``treatments`` maps each routed feature to passthrough, median, zero or ordinal;
    ``medians`` holds the exact fills; ``indexer`` the alphabetical string indexer.
    """

    def __init__(self, treatments: dict[str, str], medians: dict[str, float], indexer):
        self.treatments = treatments
        self.medians = medians
        self.indexer = indexer

    def columns(self, df: DataFrame, features: Sequence[str]) -> list[Column]:
        """Prepared value columns (double) for the features, in the given order."""
        out = []
        for f in features:
            t = self.treatments[f]
            if t == "median":
                out.append(F.coalesce(as_number(df, f), F.lit(self.medians[f])).alias(f + FILL_SUFFIX))
            elif t in ("passthrough", "zero"):
                out.append(F.coalesce(as_number(df, f), F.lit(0.0)).alias(f + FILL_SUFFIX))
            else:
                idx = F.col(f + CODE_SUFFIX)
                m = len(self._labels(f))
                out.append(F.when(quoted(f).isNull(), F.lit(-2.0))
                           .when(idx == m, F.lit(-1.0))
                           .otherwise(idx).cast("double").alias(f + FILL_SUFFIX))
        return out

    def _labels(self, f: str) -> list[str]:
        ins = self.indexer.getInputCols()
        return list(self.indexer.labelsArray[ins.index(f)])

    def transform(self, df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` columns plus one prepared double column per feature."""
        staged = self.indexer.transform(df) if self.indexer is not None else df
        return staged.select(*[quoted(k) for k in keep], *self.columns(staged, features))


def fit_named_prep(fit: DataFrame, treatments: dict[str, str]) -> NamedPrep:
    """Fit exact medians and alphabetical codes on ``fit`` for the routed features."""
    fit = fit.select(*[quoted(f) for f in treatments]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_named_prep(fit, treatments)
    finally:
        fit.unpersist()


def _fit_named_prep(fit: DataFrame, treatments: dict[str, str]) -> NamedPrep:
    medians = exact_medians(fit, [f for f, t in treatments.items() if t == "median"])
    strings = [f for f, t in treatments.items() if t == "ordinal"]
    indexer = None
    require_labels(fit, strings)
    if strings:
        indexer = StringIndexer(
            inputCols=strings, outputCols=[f + CODE_SUFFIX for f in strings],
            stringOrderType="alphabetAsc", handleInvalid="keep").fit(fit)
    return NamedPrep(treatments, medians, indexer)


def impute_constant(df: DataFrame, cols: Sequence[str], value: int = 0) -> DataFrame:
    """Replace missing values of the given count columns with ``value``; types are kept."""
    out = []
    for c in df.columns:
        if c in set(cols):
            dtype = df.schema[c].dataType
            filled = F.coalesce(quoted(c), F.lit(value))
            if isinstance(dtype, (T.FloatType, T.DoubleType)):
                filled = F.when(F.isnan(quoted(c)), F.lit(float(value))).otherwise(filled)
            out.append(filled.cast(dtype).alias(c))
        else:
            out.append(quoted(c))
    return df.select(*out)
