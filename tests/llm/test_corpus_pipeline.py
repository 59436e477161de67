"""The whole corpus pipeline on stored documents."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from prunewood.session import shared_dir


def stored_tables(spark):
    return set(os.listdir(shared_dir(spark).removeprefix("file:")))


def test_pipeline_packs_what_the_stages_keep(spark, sf0001):
    before = stored_tables(spark)
    packed = corpus_pipeline.run(spark, sf0001)
    left = stored_tables(spark) - before
    assert len(left) == 1 and next(iter(left)).startswith("packing-")
    documents = {r["doc_id"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()}
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert kept < documents and len(kept) > 0.5 * len(documents)
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max("sequence_length").alias("full"))
    assert sequences.filter("n <> full").count() == 0


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_and_take_odd_rows(spark, odd_dir, name):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, docs, odd_dir).schema == docs.schema
    assert stage(spark, docs.limit(0), odd_dir).count() == 0
