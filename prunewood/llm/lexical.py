"""Exact ranked search for terms, with posting lists blocked by document similarity.

Every document is scanned once for the terms that the items ask for. A task then indexes the
documents it holds: each term's posting list is clustered into blocks of similar documents, and a
block is summed up by its largest impact for every term, whatever document has it. For an item,
lists are opened from the one that can add most. A block is skipped only if its summary proves that
no document in it can reach the item's k-th best score so far, and the search ends when all lists
left together can't; so the result is that of scoring every document. A list is blocked when an
item first opens it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prunewood.llm.tables import remove, saved, store
from prunewood.llm.words import find_words, text_slices, utf8

MAX_TERMS = 20_000        # terms that one pass over the documents looks for
SHARD_POSTINGS = 2_000_000
BLOCK_DOCUMENTS = 64
MAX_BLOCKS = 256          # of one posting list in a shard
SKETCH = 16
SUMMARY_CELLS = 32_000_000  # cells of block summaries that are kept at a time

_code = np.arange(256)
_to_space = np.where((_code >= 0x80) | np.isin(_code, np.frombuffer(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8)), _code, 0x20).astype(np.uint8)


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, term hash) of every term: a run of ASCII letters and digits and other characters beyond ASCII."""
    data, offsets = utf8(texts)
    starts, _, hashes = find_words(_to_space[data], offsets)
    return np.searchsorted(offsets, starts, "right") - 1, hashes


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values, pa.int32()))


def count_terms(vocabulary: np.ndarray):
    """For each document its number of terms, and which terms of the sorted vocabulary it has how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            owner, hashes = terms_of(batch.column("text"))
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            hit = vocabulary[at] == hashes
            pairs, counts = np.unique(owner[hit] * len(vocabulary) + at[hit], return_counts=True)
            doc, term = pairs // len(vocabulary), pairs % len(vocabulary)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(owner, minlength=len(batch))),
                 _lists(doc, term, len(batch)), _lists(doc, counts, len(batch))], ["doc_id", "size", "terms", "counts"])
    return count


def _holders(n_terms: int):
    """How many documents of a task have each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(n_terms, np.int64)
        for batch in batches:
            n += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        term = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n[term])], ["term", "n"])
    return count


class Best:
    """The k best (score, document) pairs of one item; equal scores go to the smaller id, null ids last."""

    def __init__(self, k: int):
        self.k, self.found = k, []

    @property
    def needed(self) -> int:
        """The least score that may still enter."""
        return -self.found[-1][0] if len(self.found) == self.k else 1

    def add(self, scores: np.ndarray, ids: list) -> None:
        self.found = sorted([*self.found, *((-int(s), i is None, i or 0) for s, i in zip(scores, ids))])[:self.k]


class Shard:
    """An index of some documents: rows of (term, impact) by document, and posting lists in blocks."""

    def __init__(self, ids: list, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.ids, self.starts, self.terms, self.impacts, self.n_terms = ids, starts, terms, impacts, n_terms
        by_term = np.argsort(terms, kind="stable")
        self.posting_docs = np.repeat(np.arange(len(ids)), np.diff(starts))[by_term]
        self.list_starts = np.searchsorted(terms[by_term], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        held = np.flatnonzero(np.diff(self.list_starts))
        if len(held):
            self.most[held] = np.maximum.reduceat(impacts[by_term], self.list_starts[held])
        directions = np.random.RandomState(7).randn(n_terms, SKETCH).astype(np.float32)
        self.sketch = np.zeros((len(ids), SKETCH), np.float32)
        full = np.flatnonzero(np.diff(starts))
        for part in np.array_split(full, max(1, len(terms) // 500_000)):
            if len(part):
                rows = slice(starts[part[0]], starts[part[-1] + 1])
                self.sketch[part] = np.add.reduceat(directions[terms[rows]] * impacts[rows, None].astype(np.float32),
                                                    starts[part] - starts[part[0]])
        self.blocks: dict[int, tuple] = {}
        self.cells = 0

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all (term, impact) pairs of these documents, and where each document's begin."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        ends = np.cumsum(sizes)
        return np.arange(ends[-1]) + np.repeat(self.starts[docs] - ends + sizes, sizes), ends - sizes

    def blocked(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A posting list's documents by block, where each block begins, and each block's largest impacts."""
        if term not in self.blocks:
            docs = self.posting_docs[self.list_starts[term]:self.list_starts[term + 1]]
            n = min(MAX_BLOCKS, -(-len(docs) // BLOCK_DOCUMENTS))
            middles = self.sketch[docs[np.arange(n) * len(docs) // n]]
            block = (self.sketch[docs] @ middles.T - (middles ** 2).sum(1) / 2).argmax(1)
            order = np.argsort(block, kind="stable")
            docs, block = docs[order], block[order]
            at, begin = self.entries(docs)
            summary = np.zeros(n * self.n_terms, np.int64)
            row = np.repeat(block * self.n_terms, np.diff(np.append(begin, len(at))))
            np.maximum.at(summary, row + self.terms[at], self.impacts[at])
            if self.cells + len(summary) > SUMMARY_CELLS:
                self.blocks, self.cells = {}, 0
            self.cells += len(summary)
            self.blocks[term] = docs, np.searchsorted(block, np.arange(n + 1)), summary.reshape(n, self.n_terms)
        return self.blocks[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add this shard's best documents for an item with these distinct terms."""
        ceilings = weights * self.most[terms]
        order = np.argsort(-ceilings, kind="stable")
        order = order[ceilings[order] > 0]
        terms, weights, ceilings = terms[order], weights[order], ceilings[order]
        left = np.cumsum(ceilings[::-1])[::-1]
        weight = np.zeros(self.n_terms, np.int64)
        weight[terms] = weights
        seen = np.zeros(len(self.ids), bool)
        for i, term in enumerate(terms):
            if left[i] < best.needed:
                break
            docs, begin, summary = self.blocked(int(term))
            # a document that no earlier list gave has none of the earlier terms
            bounds = summary[:, terms[i:]] @ weights[i:]
            blocks = np.argsort(-bounds, kind="stable")
            done, wave = 0, 2
            while done < len(blocks) and bounds[blocks[done]] >= best.needed:
                opened = blocks[done:done + wave]
                opened = opened[bounds[opened] >= best.needed]
                done, wave = done + wave, wave * 4
                found = np.concatenate([docs[begin[b]:begin[b + 1]] for b in opened])
                found = found[~seen[found]]
                if len(found):
                    seen[found] = True
                    at, starts = self.entries(found)
                    scores = np.add.reduceat(weight[self.terms[at]] * self.impacts[at], starts)
                    good = np.flatnonzero(scores >= best.needed)
                    if len(good) > best.k:
                        good = good[scores[good] >= np.partition(scores[good], -best.k)[-best.k]]
                    best.add(scores[good], [self.ids[d] for d in found[good]])


def impacts_of(counts: np.ndarray, sizes: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What each count adds per unit of weight: it saturates, later in a document longer than the average."""
    if int(sizes.max(initial=0)) * documents * 90 < 1 << 63:
        length = 10 + 90 * sizes * documents // total
    else:
        length = np.array([10 + 90 * int(s) * documents // total for s in sizes], np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


def _search(docs: DataFrame, items: list[tuple[int, np.ndarray]], k: int) -> DataFrame:
    """The k best documents for each (item number, term hashes)."""
    spark = docs.sparkSession
    vocabulary = np.unique(np.concatenate([hashes for _, hashes in items]))
    n_terms = len(vocabulary)
    rows, path = store(docs.select("doc_id", "text").mapInArrow(
        count_terms(vocabulary), "doc_id long, size long, terms array<int>, counts array<int>"), "term-counts")
    size = rows.filter("size > 0").agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(1)).alias("total")).first()
    documents, total = size["n"], size["total"]
    holders = np.zeros(n_terms, np.int64)
    for r in (rows.select("terms").mapInArrow(_holders(n_terms), "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()):  # at most one row per asked term
        holders[r["term"]] = r["n"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    asked = [(number, np.searchsorted(vocabulary, hashes)) for number, hashes in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in asked]
        for shard in shards(batches):
            for (_, terms), found in zip(asked, best):
                shard.search(terms, weight[terms], found)
        out = [(number, i if not missing else None, -s) for (number, _), b in zip(asked, best) for s, missing, i in b.found]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in out], pa.int64()) for c in range(3)],
                                         ["item", "doc_id", "score"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings >= SHARD_POSTINGS:
                yield shard(held)
                held, postings = [], 0
        if held:
            yield shard(held)

    def shard(held: list[pa.RecordBatch]) -> Shard:
        table = pa.Table.from_batches(held).combine_chunks()
        terms, counts = [table[c].combine_chunks() for c in ("terms", "counts")]
        found = np.diff(terms.offsets.to_numpy())
        sizes = np.repeat(table["size"].to_numpy(), found)
        return Shard(table["doc_id"].to_pylist(), np.concatenate([[0], np.cumsum(found)]), terms.flatten().to_numpy(),
                     impacts_of(counts.flatten().to_numpy().astype(np.int64), sizes, documents, total), n_terms)

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = saved(rows.mapInArrow(search, "item long, doc_id long, score long")
                  .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), "best-documents")
    remove(spark, path)
    return found


def _blocks_of_items(items: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Items as (number, distinct term hashes), so many at a time that they have ``MAX_TERMS`` terms or one is longer."""
    block, terms = [], 0
    for row in items.select("_item", "text").toLocalIterator():
        hashes = np.unique(terms_of(pa.array([row["text"]], pa.string()))[1])
        if block and terms + len(hashes) > MAX_TERMS:
            yield block
            block, terms = [], 0
        if len(hashes):
            block.append((row["_item"], hashes))
            terms += len(hashes)
    if block:
        yield block


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item, equal scores by ascending id.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. A term's
    weight falls with the share of documents that have it, and counts saturate sooner in short
    documents. Items without terms (null and empty texts too) give no rows, and neither do items
    whose terms no document has. An item row that comes twice counts once; items that share an id
    but not a text are ranked apart. Repeated document rows are documents of their own. The driver
    reads the items one by one; each pass over the documents answers those with ``MAX_TERMS`` terms.
    """
    asked = saved(items.select("item_id", "text").distinct().withColumn("_item", F.monotonically_increasing_id()), "items")
    found = [_search(docs, block, k) for block in _blocks_of_items(asked)]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    ranked = found[0]
    for other in found[1:]:
        ranked = ranked.unionByName(other)
    return (ranked.join(asked.select("_item", "item_id"), F.col("item") == F.col("_item"))
            .select("item_id", "rank", "doc_id", "score"))
