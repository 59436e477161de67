"""Toxic documents by a chain of linear classifiers.

The categories are predicted one after the other; each model sees the text and the probabilities
of the categories before it. While training, those probabilities come from models that haven't
seen the document, as they will when new documents are scored. Features are the words of a
text and how they begin, so inflected forms of a known insult count as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prunewood.llm.linear import SparseRows, fit_logistic, sigmoid
from prunewood.llm.tables import saved
from prunewood.llm.words import find_words, mix, text_slices, utf8

MAX_LABELLED = 20_000
MAX_FEATURES = 4_000
BEGINNINGS = (4, 5, 6)
FOLDS = 3
SLICE_BYTES = 1 << 20  # of text whose features are in memory at a time

_letter = np.zeros(256, bool)
_letter[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = True
_to_space = np.where(_letter, np.arange(256), 0x20).astype(np.uint8)
_lower = np.arange(256, dtype=np.uint64)
_lower[ord("A"):ord("Z") + 1] += 32


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature hash) for each word and word beginning of every text.

    Punctuation separates words, except that how a run of non-space characters ends is a feature.
    """
    data, offsets = utf8(texts)
    letters = _to_space[data]
    starts, ends, hashes = find_words(letters, offsets)
    owner = np.searchsorted(offsets, starts, "right") - 1
    owners, features = [owner], [hashes]
    for size in BEGINNINGS:
        long = np.flatnonzero(ends - starts > size)
        value = np.full(len(long), size, np.uint64)
        for k in range(size):
            value = value * np.uint64(257) + _lower[data[starts[long] + k]]
        owners.append(owner[long])
        features.append(mix(value))
    starts, ends, _ = find_words(data, offsets)
    long = np.flatnonzero((ends - starts > 2) & ~_letter[data[np.maximum(ends - 2, 0)]] if len(ends) else ends > 0)
    if len(long):
        tail = data[ends[long] - 1].astype(np.uint64) * np.uint64(257) + data[ends[long] - 2]
        owners.append(np.searchsorted(offsets, starts[long], "right") - 1)
        features.append(mix(tail + np.uint64(1 << 60)))
    return np.concatenate(owners), np.concatenate(features)


def _known(texts: pa.Array, vocabulary: np.ndarray) -> list[np.ndarray]:
    """For each text, the numbers of the vocabulary's features that it has."""
    owner, feature = text_features(texts)
    if len(vocabulary):
        likely = np.zeros(1 << 16, bool)  # most words are told apart by 16 bits
        likely[(vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
        maybe = likely[(feature & np.uint64(0xFFFF)).astype(np.int64)]
        owner, feature = owner[maybe], feature[maybe]
        at = np.minimum(np.searchsorted(vocabulary, feature), len(vocabulary) - 1)
        found = vocabulary[at] == feature
        pairs = np.unique(owner[found] * len(vocabulary) + at[found])
        owner, number = pairs // len(vocabulary), pairs % len(vocabulary)
    else:
        owner = number = np.zeros(0, np.int64)
    return np.split(number, np.searchsorted(owner, np.arange(1, len(texts)))) if len(texts) else []


@dataclass
class ChainModel:
    """A fitted chain: the features it knows and, per category in order, weights and the
    probability from which on a document belongs to it."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: list[np.ndarray]
    thresholds: list[float]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row per text, one column per category."""
        rows = SparseRows(_known(texts, self.vocabulary), len(self.vocabulary))
        for weights in self.weights:
            rows.dense = np.column_stack([rows.dense, sigmoid(rows.scores(weights))])
        return rows.dense


def best_threshold(chance: np.ndarray, label: np.ndarray) -> float:
    """The cut between two probabilities that gives the best F1; a half if there is nothing to find."""
    order = np.argsort(-chance, kind="stable")
    chance, label = chance[order], label[order]
    if not label.any():
        return 0.5
    f1 = 2 * np.cumsum(label) / (np.arange(1, len(label) + 1) + label.sum())
    f1[:-1][chance[:-1] == chance[1:]] = 0
    last = int(f1.argmax())
    return float(chance[last] + chance[last + 1]) / 2 if last + 1 < len(chance) else float(chance[last])


def _count_features(categories: tuple[str, ...]):
    """Documents with each feature, in all and by category, summed over a batch."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            owner, feature = text_features(batch.column("text"))
            order = np.lexsort((owner, feature))
            owner, feature = owner[order], feature[order]
            new = np.r_[True, (feature[1:] != feature[:-1]) | (owner[1:] != owner[:-1])][:len(owner)]
            owner, feature = owner[new], feature[new]
            found, first = np.unique(feature, return_index=True)
            sums = [np.diff(np.r_[first, len(feature)])]
            for name in categories:
                label = batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)[owner]
                sums.append(np.add.reduceat(label, first) if len(first) else label)
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64) if x.dtype != np.uint64 else x.view(np.int64))
                                              for x in (found, *sums)], ["feature", "n", *categories])
    return count


def fit_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, Column]) -> ChainModel:
    """Fit the chain on labelled documents, at most ``MAX_LABELLED`` of them, chosen by id hash.

    ``labels`` has doc_id and what the category conditions read; rows without a document, a text
    or a definite category are left out. The features kept are those that occur in three
    documents or more and tell a category best, ``MAX_FEATURES`` at most. Without labelled
    documents every probability is a half.
    """
    names = tuple(categories)
    known = labels.select("doc_id", *[c.cast("int").alias(n) for n, c in categories.items()]).dropna()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    sample = saved(docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id"), "labelled")
    size = sample.agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]).first()
    schema = "feature long, n long, " + ", ".join(f"{c} long" for c in names)
    counts = (sample.select("text", *names).mapInArrow(_count_features(names), schema)
              .groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("n", *names)]).filter("n >= 3"))
    vocabulary = []
    for name in names:
        share = size[name] / max(1, size["n"])
        # squared surprise: how far the category's count lies from its expected one
        surprise = F.abs(F.col(name) - F.col("n") * share) / F.sqrt(F.col("n") * share + 1)
        vocabulary += [r["feature"] for r in
                       counts.orderBy(surprise.desc(), "feature").limit(MAX_FEATURES // len(names)).collect()]
    vocabulary = np.unique(np.array(vocabulary, np.int64).view(np.uint64))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [pa.array(_known(batch.column("text"), vocabulary), pa.list_(pa.int32())),
                 *[batch.column(c) for c in ("doc_id", *names)]], ["known", "doc_id", *names])

    rows = sample.mapInArrow(features, "known array<int>, doc_id long, " + ", ".join(f"{c} int" for c in names))
    table = rows.toArrow().sort_by("doc_id").combine_chunks()  # at most MAX_LABELLED rows
    data = SparseRows.from_lists(table["known"], len(vocabulary))
    fold = np.arange(data.n) % FOLDS
    weights, thresholds = [], []
    for name in names:
        label = table[name].to_numpy().astype(float)
        weights.append(fit_logistic(data, label))
        unseen = np.zeros(data.n)
        for k in range(FOLDS):
            held = fold == k
            unseen[held] = sigmoid(data.take(held).scores(fit_logistic(data.take(~held), label[~held])))
        thresholds.append(best_threshold(unseen, label))
        data.dense = np.column_stack([data.dense, unseen])
    return ChainModel(names, vocabulary, weights, thresholds)


def score_documents(docs: DataFrame, model: ChainModel) -> DataFrame:
    """``docs`` with one more column, ``_chances``: the categories' probabilities in order.

    Null and empty texts have no features and get the categories' base rates.
    """
    schema = docs.select("*", F.array(F.lit(0.0)).alias("_chances")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            chances = pa.array(list(model.probabilities(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, chances], [*batch.schema.names, "_chances"])

    return docs.mapInArrow(score, schema)
