"""Class-based bigram language model.

Exchange clustering gives every counted word a class: the one where the class bigrams are most
likely. The commonest words settle first, one move at a time. Then come the frequent words, all at
once in sweeps that each are a Spark job: it counts the classes before and after every word, and
each word picks its best class by them. Last, every other word picks its class by the classes
before it. A word's probability is that of its class after the class before it, times its share in
the class. As the word before, words that aren't frequent count as one class of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prunewood.llm.tables import saved
from prunewood.llm.words import find_words, mix, text_slices, utf8

CLASSES = 64           # of words
END = CLASSES          # the class of the end of a text
RARE = CLASSES + 1     # of a word before that isn't frequent; in ``chances``, of a word without a count
BEFORE = CLASSES + 2   # contexts up to here are classes before a word, then come those after it
SELF = BEFORE + CLASSES + 1  # the word itself comes before
FIRST_WORDS = 1000     # that settle one by one
FREQUENT = 1 << 17     # words at most whose classes and counts travel with the model; the others are joined
SWEEPS = 2
PRIOR = 0.1
END_WORD = np.uint64(0x0123456789ABCDEF)
ENTRIES = 50_000       # contexts looked at together


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hash and text number of every token; each text closes with the end token."""
    data, offsets = utf8(texts)
    starts, _, hashes = find_words(data, offsets)
    of_text = np.searchsorted(starts, offsets[1:])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.r_[0, of_text]))
    return np.insert(hashes, of_text, END_WORD), np.insert(text, of_text, np.arange(len(of_text)))


def _lookup(sorted_words: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words in a sorted table, and which of them are there."""
    if not len(sorted_words):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(sorted_words, words), len(sorted_words) - 1)
    return at, sorted_words[at] == words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found, n = np.unique(token_stream(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])


def xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(bigrams: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Assign units to classes so that the class bigrams are as likely as possible.

    ``bigrams[u, v]`` counts v after u. Units start by frequency, in turn. One after the other is
    taken out of its class and put where the sum of n log n over class bigrams, less that over the
    classes' own counts, is greatest.
    """
    n = len(bigrams)
    order = np.argsort(-bigrams.sum(0), kind="stable")
    of = np.empty(n, np.int64)
    of[order] = np.arange(n) % classes
    member = np.eye(classes)[of]
    after, before = bigrams @ member, member.T @ bigrams   # unit to class, class to unit
    table = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for u in order:
            old, own = of[u], bigrams[u, u]
            right, left = after[u].copy(), before[:, u].copy()
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            rows, columns = table.sum(1) + left, table.sum(0) + right
            gain = (xlogx(table + right) - xlogx(table)).sum(1) + (xlogx(table.T + left) - xlogx(table.T)).sum(1)
            both = np.diag(table)
            gain += (xlogx(both + right + left + own) - xlogx(both + right) - xlogx(both + left) + xlogx(both))
            gain -= (xlogx(rows + right.sum() + own) - xlogx(rows) + xlogx(columns + left.sum() + own) - xlogx(columns))
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moved += 1
                of[u] = new
                after[:, old] -= bigrams[:, u]
                after[:, new] += bigrams[:, u]
                before[old] -= bigrams[u]
                before[new] += bigrams[u]
        if not moved:
            break
    return of


def best_classes(contexts: np.ndarray, table: np.ndarray, current: np.ndarray) -> np.ndarray:
    """The class where each word makes the class bigrams most likely while all others stay.

    ``contexts[w]`` counts the classes before and after word w, and itself before it. ``table[h, c]``
    counts class c after h, the words' own bigrams included if they have a ``current`` class (else -1).
    """
    x, y, own = contexts[:, :BEFORE], contexts[:, BEFORE:SELF], contexts[:, SELF]
    placed = np.flatnonzero(current >= 0)
    gain = np.zeros((len(contexts), CLASSES))
    for side, other, cells in ((x, y, table[:, :CLASSES]), (y, x, table[:CLASSES].T)):
        word, near = np.nonzero(side)
        n, old = side[word, near], current[word]
        base = cells[near].astype(float)
        mine = np.flatnonzero(old >= 0)
        base[mine, old[mine]] -= n[mine]
        mine = np.flatnonzero((old >= 0) & (near == old))
        base[mine] -= other[word[mine], :CLASSES]
        base[mine, old[mine]] -= own[word[mine]]
        change = xlogx(base + n[:, None]) - xlogx(base)
        if len(word):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            gain[word[first]] += np.add.reduceat(change, first)
        total = np.tile(cells.sum(0).astype(float), (len(contexts), 1))
        total[current < 0] += other[current < 0, :CLASSES]  # these count for their neighbours' classes from now on
        size = side.sum(1) + own
        total[placed, current[placed]] -= size[placed]
        gain -= xlogx(total + size[:, None]) - xlogx(total)
    both = np.tile(np.diag(table[:CLASSES, :CLASSES]).astype(float), (len(contexts), 1))
    x, y = x[:, :CLASSES], y[:, :CLASSES]
    both[placed, current[placed]] -= (x + y)[placed, current[placed]] + own[placed]
    gain += xlogx(both + x + y + own[:, None]) - xlogx(both + x) - xlogx(both + y) + xlogx(both)
    best = gain.argmax(1)
    stays = placed[gain[placed, current[placed]] >= gain[placed, best[placed]] - 1e-6]
    best[stays] = current[stays]
    return best


@dataclass
class ClassModel:
    """What scoring needs besides the words that aren't frequent."""

    words: np.ndarray        # hashes of the frequent words, sorted
    counts: np.ndarray
    class_of: np.ndarray     # -1: none yet
    end_count: int
    tokens: int              # N
    types: int               # V
    chances: np.ndarray | None = None  # log10 probability of a class after a class, less that of the class's size

    @property
    def base_spread(self) -> float:
        return math.log10(self.tokens + PRIOR * (self.types + 1))

    def classes(self, words: np.ndarray) -> np.ndarray:
        at, found = _lookup(self.words, words)
        known = np.where(found, self.class_of[at], -1) if len(self.words) else np.full(len(words), -1)
        return np.where(words == END_WORD, END, known)


def _first_classes(docs: DataFrame, model: ClassModel) -> None:
    """Let the commonest words settle; their bigrams are few enough for one process."""
    first = np.sort(np.argsort(-model.counts, kind="stable")[:FIRST_WORDS])
    common, size = model.words[first], len(first)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size * size, np.int64)
        for batch in text_slices(batches):
            at, found = _lookup(common, token_stream(batch.column("text"))[0])
            both = found[1:] & found[:-1]
            table += np.bincount((at[:-1] * size + at[1:])[both], minlength=len(table))
        pair = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int32)), pa.array(table[pair])], ["pair", "n"])

    if size:
        pairs = docs.select("text").mapInArrow(count_bigrams, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
        bigrams = np.zeros(size * size)
        bigrams[pairs["pair"]] = pairs["n"]
        model.class_of[first] = exchange_classes(bigrams.reshape(size, size), CLASSES)


def word_contexts(docs: DataFrame, model: ClassModel, frequent: bool) -> DataFrame:
    """(word, near): how often each context occurs with each word, in lists of at most ``SELF`` + 1 entries.

    With ``frequent``, frequent words only, with the classes after them too. Counts are added up
    for each word and context first, so a word that is everywhere doesn't load one task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in text_slices(batches):
            words, _ = token_stream(batch.column("text"))
            if not len(words):
                continue
            classes, known = m.classes(words), _lookup(m.words, words)[1]
            context = np.r_[END, np.where(classes < 0, RARE, classes)[:-1]]
            again = np.r_[False, words[1:] == words[:-1]] & known
            context[again] = SELF
            keep = known | (words == END_WORD) | (not frequent)
            word, near = words[keep], context[keep]
            if frequent:
                after = np.flatnonzero(known[:-1] & (classes[1:] >= 0) & ~again[1:])
                word, near = np.r_[word, words[after]], np.r_[near, BEFORE + classes[after + 1]]
            _, at, n = np.unique(mix(word + mix(near.astype(np.uint64))), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word[at].view(np.int64)), pa.array(near[at].astype(np.int32)), pa.array(n)],
                                             ["word", "context", "n"])

    return saved(docs.select("text").mapInArrow(count, "word long, context int, n long")
                 .groupBy("word", "context").agg(F.sum("n").alias("n"))
                 .groupBy("word").agg(F.collect_list(F.struct("context", "n")).alias("near")), "word-contexts")


def _context_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words and their context counts, a bounded number at a time."""
    for batch in batches:
        words, near = batch.column("word").to_numpy().view(np.uint64), batch.column("near")
        sizes, entries = near.value_lengths().to_numpy(), near.flatten()
        row = np.repeat(np.arange(len(words)), sizes)
        context, n = (entries.field(k).to_numpy() for k in (0, 1))
        ends, start = np.cumsum(sizes), 0
        while start < len(words):
            low = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, low + ENTRIES, "right")))
            cut = slice(low, ends[stop - 1])
            cells = np.bincount((row[cut] - start) * (SELF + 1) + context[cut], n[cut], (stop - start) * (SELF + 1))
            yield words[start:stop], cells.reshape(-1, SELF + 1)
            start = stop


def _class_bigrams(contexts: DataFrame, model: ClassModel, table: np.ndarray | None = None) -> np.ndarray:
    """How often each class follows each; with a ``table``, words without a class take their best by it."""
    shared = contexts.sparkSession.sparkContext.broadcast((model, table))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, by = shared.value
        total = np.zeros((END + 1, BEFORE))
        for words, cells in _context_tables(batches):
            classes = m.classes(words)
            if by is not None and (new := classes < 0).any():
                classes[new] = best_classes(cells[new], by, classes[new])
            placed = classes >= 0
            classes, cells = classes[placed], cells[placed]
            np.add.at(total, classes, cells[:, :BEFORE])
            np.add.at(total, (classes, classes), cells[:, SELF])
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(total.ravel()[cell].astype(np.int64))], ["cell", "n"])

    sums = contexts.mapInArrow(add_up, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros((END + 1) * BEFORE)
    found[sums["cell"]] = sums["n"]
    return found.reshape(END + 1, BEFORE).T


def _choose(contexts: DataFrame, model: ClassModel, table: np.ndarray, move: bool) -> DataFrame:
    """(word, class, n): the best class of every word; unless they ``move``, words keep a class they have."""
    shared = contexts.sparkSession.sparkContext.broadcast((model, table))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, by = shared.value
        for words, cells in _context_tables(batches):
            classes = m.classes(words)
            open_ = (classes < 0) | move & (classes != END)
            classes[open_] = best_classes(cells[open_], by, classes[open_])
            n = cells[:, :BEFORE].sum(1) + cells[:, SELF]
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(classes.astype(np.int32)),
                                              pa.array(n.astype(np.int64))], ["word", "class", "n"])

    return contexts.mapInArrow(choose, "word long, class int, n long")


def fit_class_model(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Learn the model from every text of ``docs``; returns it with all words (word, class, n)."""
    counts = saved(docs.select("text").mapInArrow(_count_words, "word long, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    band = F.floor(8 * F.log2("n")).cast("int")  # a few hundred bands at most
    bands = sorted(counts.groupBy(band.alias("band")).agg(F.count("*").alias("types"), F.sum("n").alias("n")).collect(), reverse=True)
    lowest, held = 1 << 30, 0
    for row in bands:
        held += row["types"]
        if held > FREQUENT:
            break
        lowest = row["band"]
    frequent = counts.filter(band >= lowest).toPandas()
    words, n = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    end = counts.filter(F.col("word") == int(END_WORD)).first()
    order = np.argsort(words)
    order = order[words[order] != END_WORD]
    model = ClassModel(words[order], n[order], np.full(len(order), -1), end["n"] if end else 0,
                       sum(r["n"] for r in bands), sum(r["types"] for r in bands))

    _first_classes(docs, model)
    for _ in range(SWEEPS):
        contexts = word_contexts(docs, model, frequent=True)
        chosen = _choose(contexts, model, _class_bigrams(contexts, model), move=True).filter(F.col("class") < END).toPandas()
        class_of = model.class_of.copy()
        class_of[_lookup(model.words, chosen["word"].to_numpy(np.int64).view(np.uint64))[0]] = chosen["class"]
        model.class_of = class_of

    contexts = word_contexts(docs, model, frequent=False)
    settled = _class_bigrams(contexts, model)
    classes = saved(_choose(contexts, model, settled, move=False), "word-classes")
    table = _class_bigrams(contexts, model, settled)
    types = np.zeros(END + 1)
    for row in classes.groupBy("class").agg(F.count("*").alias("types")).collect():
        types[row["class"]] = row["types"]
    share = (table.sum(0) + 1) / (table.sum() + END + 1)
    transitions = (table + 10 * share) / (table.sum(1, keepdims=True) + 10)
    unknown = np.r_[np.ones(CLASSES), 0 if end else 1]  # each class of words keeps room for one without a count
    sizes = table.sum(0) + PRIOR * (types + unknown)
    after = transitions / sizes
    model.chances = np.log10(np.c_[after, after[:, :CLASSES].sum(1)])
    return model, classes


def score_texts(docs: DataFrame, model: ClassModel, classes: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, held_out).

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (all words independent)
    and score (the class model), both log10 probabilities of the whole text and its end. A word
    without a count may be of any class and takes what the classes keep for such words. Null and
    empty texts are an end alone; each row is scored by itself, repeated ones too.
    """
    spark = docs.sparkSession
    broadcast = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = broadcast.value
        for batch in text_slices(batches):
            words, text = token_stream(batch.column("text"))
            own = m.classes(words)
            before = np.r_[END, np.where(own < 0, RARE, own)[:-1]][:len(own)]
            at, _ = _lookup(m.words, words)
            local = own >= 0
            n = np.where(own == END, m.end_count, np.where(local, m.counts[at] if len(m.counts) else 0, 0))
            shared = np.where(local, np.log10(n + PRIOR), 0.0)  # the same numerator in both models
            sums = [np.bincount(text, w, len(batch)) for w in (
                shared - m.base_spread, shared + np.where(local, m.chances[before, own], 0.0), n > 0)]
            rare = pa.StructArray.from_arrays([pa.array(words[~local].view(np.int64)), pa.array(before[~local].astype(np.int32))],
                                              ["word", "before"])
            cuts = np.r_[0, np.cumsum(np.bincount(text[~local], minlength=len(batch)))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.bincount(text, minlength=len(batch))),
                 pa.array(sums[0]), pa.array(sums[1]), pa.array(sums[2].astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(cuts), rare)],
                ["doc_id", "held_out", "n_tokens", "base", "model", "known", "rare"])

    local = saved(docs.select("doc_id", "text", "held_out").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, base double, model double, known long, "
               "rare array<struct<word: long, before: int>>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    chances = spark.createDataFrame([(h, c, float(p)) for h, row in enumerate(model.chances) for c, p in enumerate(row)],
                                    "before int, class int, chance double")  # a fixed number of rows
    numerator = F.log10(F.coalesce("n", F.lit(0)) + PRIOR)
    rare = (local.select("row", F.inline("rare")).join(classes, "word", "left")
            .withColumn("class", F.coalesce("class", F.lit(RARE))).join(F.broadcast(chances), ["before", "class"])
            .groupBy("row").agg(F.sum(numerator).alias("more"), F.sum("chance").alias("chance"),
                                F.count("n").alias("more_known")))
    more = F.coalesce("more", F.lit(0.0))
    return local.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"),
        (F.col("model") + more + F.coalesce("chance", F.lit(0.0))).alias("score"))


def held_out_tenth(doc_id: Column) -> Column:
    """A repeatable tenth of the ids, by the checksum of the id as text; null ids are trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def score_with_held_out(docs: DataFrame) -> DataFrame:
    """Train on nine tenths of the documents and score them all (see ``score_texts``)."""
    docs = docs.select("doc_id", "text", held_out_tenth(F.col("doc_id")).alias("held_out"))
    model, counts = fit_class_model(docs.filter(~F.col("held_out")))
    return score_texts(docs, model, counts)
