"""Prepare a training corpus from a table of documents, in stages.

Toxic documents go, then all but one of each group of near duplicates, then passages that repeat
across documents; the sources are mixed to their target weights, and the result is packed into
training sequences. Each stage reads what the one before it kept. If that is stored by then, the
working tables of the stage before are deleted when the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prunewood.llm import mixing, packing, queries, repeats, similar, toxicity
from prunewood.llm.tables import noting_tables, remove, saved, store, with_row_keys

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

CACHED_WORDS = 150_000  # other stages' tasks may run in the same Python workers

_left_by_stage: ContextVar[tuple[str, ...]] = ContextVar("left_by_stage", default=())


def _clearing(stage: Stage) -> Stage:
    """The stage, after deleting what the stage before it in this thread no longer needs."""
    @wraps(stage)
    def apply(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        still_read = _remove_left(spark, docs)
        with noting_tables() as made:
            try:
                return stage(spark, docs, sf_dir)
            finally:
                _left_by_stage.set((*still_read, *made))
    return apply


def _remove_left(spark: SparkSession, docs: DataFrame) -> list[str]:
    """Delete the noted tables, but for those that ``docs`` still reads; return these."""
    noted = _left_by_stage.get()
    folders = {file.rsplit("/", 2)[-2] for file in docs.inputFiles()} if noted else set()
    still_read = [path for path in noted if path.rsplit("/", 1)[-1] in folders]
    for path in noted:
        if path not in still_read:
            remove(spark, path)
    _left_by_stage.set(tuple(still_read))
    return still_read


@_clearing
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't call toxic."""
    model = queries.toxicity_model(spark, sf_dir)
    scored = toxicity.score_documents(docs, model)
    return scored.filter(F.col("_chances")[1] < model.thresholds[1]).drop("_chances")


@_clearing
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles.

    Documents are told apart by row, so copies under one id and documents without an id count too.
    """
    rows = with_row_keys(docs)
    groups = similar.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=5, percent=80)
    members = saved(groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row"),
                    "row-groups")
    kept = (members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
            .select("first._row"))
    others = saved(members.join(kept, "_row", "left_anti").select("_row"), "other-rows")
    return rows.join(others, "_row", "left_anti").select(docs.columns)


@_clearing
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that earlier rows have; a text that is nothing else goes.

    Rows that share an id, or have none, are documents of their own.
    """
    rows = with_row_keys(docs).withColumns({"_id": F.col("doc_id"), "doc_id": F.col("_row")}).drop("_row")
    cut = repeats.without_repeats(rows).withColumn("doc_id", F.col("_id"))
    emptied = (F.col("_removed") > 0) & (F.trim("text") == "")
    return (cut.filter(~F.coalesce(emptied, F.lit(False)))
            .withColumn("n_chars", F.when(F.col("_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


@_clearing
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


@_clearing
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences; one row per piece of a document."""
    return packing.pack_documents(docs, queries.tokenizer_file(), cached_words=CACHED_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again.

    Only the last result stays stored.
    """
    docs, path = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), None
    for name, stage in STAGES:
        read = path
        docs, path = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if read:
            remove(spark, read)
    _remove_left(spark, docs)
    return docs
