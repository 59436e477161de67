"""Remove passages that repeat across documents, by content-defined chunking.

A gear hash rolls over the words of a text; a chunk ends where the hash is the smallest of its
surroundings. The cuts depend on the words next to them alone, so a passage is cut alike in every
document, whatever stands before it, and an insertion changes only the chunks that it touches.
Chunks are compared by digest. The first place of a chunk keeps it. A run of chunks that have come
before is compared, word by word, with what surrounds its first place, so it reaches from the real
start of the passage to its end; runs that are long enough then are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prunewood.llm.words import find_words, mix, text_slices, utf8

REACH = 4        # words on each side among which a cut has the smallest hash
EDGE = 16        # words on each side of a chunk's first place that later runs are compared with
CORE_WORDS = 8   # of whole chunks that a run starts from
MIN_WORDS = 35   # shorter passages stay


def gear_hashes(words: np.ndarray) -> np.ndarray:
    """A gear hash at each word: every step shifts by 16 bits, so four words are in reach."""
    gear = mix(words)
    rolled = gear.copy()
    for step in (1, 2):
        rolled[step:] = rolled[step:] + (rolled[:-step].copy() << np.uint64(16 * step))
    return rolled


def chunk_ends(words: np.ndarray) -> np.ndarray:
    """Where the chunks of a text end, in words; the last one ends with the text."""
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    rolled = mix(gear_hashes(words) >> np.uint64(16))
    smallest = np.ones(n, bool)
    for step in range(1, REACH + 1):
        smallest[step:] &= rolled[step:] < rolled[:-step]
        smallest[:-step] &= rolled[:-step] <= rolled[step:]
    return np.union1d(np.flatnonzero(smallest) + 1, n)


def _digests(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each chunk's words in their order."""
    starts = np.r_[0, ends[:-1]]
    inside = np.arange(len(words)) - np.repeat(starts, ends - starts)
    return mix(np.add.reduceat(mix(words + mix(inside.astype(np.uint64))), starts))


def _marks(words: np.ndarray) -> np.ndarray:
    """One byte for each word, never zero."""
    return np.maximum(words >> np.uint64(56), 1).astype(np.uint8)


def _surroundings(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each chunk, the marks of the ``EDGE`` words before it and after it; zero beyond the text."""
    none = np.zeros(EDGE, np.uint8)
    near = np.lib.stride_tricks.sliding_window_view(np.r_[none, _marks(words), none], EDGE)
    return np.hstack([near[starts], near[ends + EDGE]])


def _same_edge(own: np.ndarray, first: bytes) -> int:
    """How many marks agree from the start on."""
    n = min(len(own), len(first))
    differ = np.flatnonzero(own[:n] != np.frombuffer(first, np.uint8)[:n])
    return int(differ[0]) if len(differ) else n


def _chunks(docs: DataFrame, surroundings: bool) -> DataFrame:
    """Every chunk's digest, doc_id and place in its text, with its surroundings or with its words' places."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = utf8(batch.column("text"))
            starts, _, words = find_words(data, offsets)
            of_text = np.searchsorted(starts, offsets)
            rows, places, digests, firsts, sizes, near = ([np.zeros(0, np.int64)] for _ in range(6))
            near = [np.zeros((0, 2 * EDGE), np.uint8)]
            for row, (a, b) in enumerate(zip(of_text[:-1], of_text[1:])):
                if b > a:
                    ends = chunk_ends(words[a:b])
                    first = np.r_[0, ends[:-1]]
                    rows.append(np.full(len(ends), row))
                    places.append(np.arange(len(ends)))
                    digests.append(_digests(words[a:b], ends).view(np.int64))
                    if surroundings:
                        near.append(_surroundings(words[a:b], first, ends))
                    else:
                        firsts.append(first)
                        sizes.append(ends - first)
            columns = {"digest": pa.array(np.concatenate(digests)),
                       "doc_id": batch.column("doc_id").take(pa.array(np.concatenate(rows))),
                       "place": pa.array(np.concatenate(places).astype(np.int32))}
            if surroundings:
                near = np.concatenate(near)
                bounds = np.arange(0, near.size + 1, 2 * EDGE, dtype=np.int32)
                columns["near"] = pa.Array.from_buffers(pa.binary(), len(near), [None, pa.py_buffer(bounds), pa.py_buffer(near)])
            else:
                columns["first_word"] = pa.array(np.concatenate(firsts).astype(np.int32))
                columns["words"] = pa.array(np.concatenate(sizes).astype(np.int32))
            yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").filter("doc_id is not null").mapInArrow(
        cut, f"digest long, doc_id {id_type}, place int, " + ("near binary" if surroundings else "first_word int, words int"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of chunks that an earlier document, or an earlier place of the same one, has too.

    Returns doc_id, first_word, end_word, first_doc_id, the document that the run's first chunk
    comes from, and before and after: marks of the words around the run at its first place. Earlier means a smaller doc_id, then a place further ahead. ``docs`` has
    doc_id, of any type that has an order, and text.
    """
    first = (_chunks(docs, surroundings=True).groupBy("digest")
             .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place", "near")).alias("first"))
             .filter("n > 1").drop("n"))
    here = F.struct("doc_id", "place")
    later = _chunks(docs, surroundings=False).join(first, "digest").filter(here > F.struct("first.doc_id", "first.place"))
    in_order = Window.partitionBy("doc_id").orderBy("place")
    return (later.withColumn("run", F.col("place") - F.dense_rank().over(in_order))
            .groupBy("doc_id", "run")
            .agg(F.min("first_word").alias("first_word"), F.max(F.col("first_word") + F.col("words")).alias("end_word"),
                 F.min(F.struct("place", "first.doc_id", "first.near")).alias("start"),
                 F.max(F.struct("place", "first.near")).alias("end"))
            .filter(F.col("end_word") - F.col("first_word") >= CORE_WORDS)
            .select("doc_id", "first_word", "end_word", F.col("start.doc_id").alias("first_doc_id"),
                    F.substring("start.near", 1, EDGE).alias("before"),
                    F.substring("end.near", EDGE + 1, EDGE).alias("after")))


def _whole_passages(runs: list[dict], words: np.ndarray, min_words: int) -> list[dict]:
    """The runs of one text out to where they stop to agree with their first place, without overlaps."""
    marks = _marks(words)
    runs = sorted(runs, key=lambda run: run["first_word"])
    found, last = [], 0
    for run, after in zip(runs, [*runs[1:], None]):
        start, end = run["first_word"], run["end_word"]
        start -= _same_edge(marks[last:start][::-1], run["before"][::-1])
        end += _same_edge(marks[end:after["first_word"] if after else None], run["after"])
        if end - start >= min_words:
            found.append({"first_word": start, "end_word": end, "first_doc_id": run["first_doc_id"]})
            last = end
    return found


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages of at least ``min_words`` words cut out of ``text``, and what was cut.

    Adds ``_runs`` (first_word, end_word, first_doc_id of each cut, null without any) and
    ``_removed``, the number of words cut. Other columns pass through, and texts without repeats
    stay as they are, null ones too. Documents with equal ids count as one place, so neither
    copy loses its text to the other.
    """
    runs = (repeated_runs(docs).groupBy(F.col("doc_id").alias("_of"))
            .agg(F.collect_list(F.struct("first_word", "end_word", "first_doc_id", "before", "after")).alias("_runs")))
    joined = docs.join(runs, F.col("doc_id") == F.col("_of"), "left").drop("_of")
    cut_runs = f"array<struct<first_word: int, end_word: int, first_doc_id: {docs.schema['doc_id'].dataType.simpleString()}>>"
    schema = docs.withColumns({"_runs": F.lit(None).cast(cut_runs), "_removed": F.lit(0).cast("long")}).schema
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = batch.column("_runs").to_pylist()
            texts = batch.column("text").to_pylist()
            removed = np.zeros(len(texts), np.int64)
            for row, spans in enumerate(found):
                if spans:
                    raw = np.frombuffer(texts[row].encode(), np.uint8)
                    starts, _, words = find_words(raw, np.array([0, len(raw)]))
                    edges = np.r_[starts, len(raw)]
                    found[row] = _whole_passages(spans, words, min_words) or None
                    kept, at = [], 0
                    for span in found[row] or []:
                        kept.append(raw[at:edges[span["first_word"]]].tobytes())
                        at = edges[span["end_word"]]
                        removed[row] += span["end_word"] - span["first_word"]
                    texts[row] = b"".join([*kept, raw[at:].tobytes()]).decode()
            id_type = batch.schema.field("_runs").type.value_type.field("first_doc_id").type
            runs_type = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("first_doc_id", id_type)]))
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names],
                 pa.array(found, runs_type), pa.array(removed)], [*names, "_runs", "_removed"])

    return joined.mapInArrow(cut, schema)
