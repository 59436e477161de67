"""The text operators applied to a folder of Parquet tables.

Each function takes (spark, folder) and reads whole tables: documents (doc_id, text, source),
labels (doc_id, quality, toxic), embeddings (vec_id, embedding), benchmark (item_id, text) or
pages (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prunewood.llm import (best_fit, centroids, fingerprints, language_model, lexical, licences, mixing, nearest, packing,
                           pages, repeats, similar, toxicity)

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all texts, beside an edited version and the next document."""
    return fingerprints.compare_with_next(_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that each document names."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector id against all vectors."""
    return nearest.top_inner_products(_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights 1, 2, 3 in turn takes from each document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by similar sets of four-word shingles."""
    return similar.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_main_text(_table(spark, folder, "pages"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ChainModel:
    """The chain of junk, then toxic, fitted on the labelled documents."""
    return toxicity.fit_chain(_table(spark, folder, "documents"), _table(spark, folder, "labels"),
                              {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1})


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its chances to be junk and toxic, and whether it counts as toxic."""
    model = toxicity_model(spark, folder)
    scored = toxicity.score_documents(_table(spark, folder, "documents").select("doc_id", "text"), model)
    return scored.select("doc_id", F.col("_chances")[0].alias("junk_chance"), F.col("_chances")[1].alias("toxic_chance"),
                         (F.col("_chances")[1] >= model.thresholds[1]).alias("toxic"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents have; what was cut, and from where it is known."""
    cut = repeats.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "text", F.col("_removed").alias("repeated_words"),
                      F.array_sort(F.array_distinct(F.coalesce(F.col("_runs.first_doc_id"), F.array().cast("array<long>"))))
                      .alias("first_doc_ids"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all texts under a class bigram model trained on nine tenths of them."""
    return language_model.score_with_held_out(_table(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    return lexical.rank_documents(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of 64 parts after ten rounds with eight centroids."""
    return centroids.cluster_vectors(_table(spark, folder, "embeddings"))


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed whole into as few sequences as possible."""
    return best_fit.pack_whole(_table(spark, folder, "documents"), tokenizer_file())
