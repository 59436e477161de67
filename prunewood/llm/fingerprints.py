"""Fingerprints of whole texts from prefix polynomial hashes.

``PrefixHashes`` keeps, for every prefix of a text, its polynomial hash modulo two primes. The
hash of any span then costs two subtractions and a shift, spans of different texts compare in
constant time, and binary search finds how far two texts agree from given positions. A
document's fingerprint is the hash of the whole span and the smallest hashes among all its short
spans, so fingerprints also tell how much of their texts two documents share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prunewood.llm.tables import saved
from prunewood.llm.words import mix

PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1220703125)
SPAN = 24
SLOTS = 64

_powers: dict[tuple[int, int], np.ndarray] = {}


def _power_table(base: int, prime: int, n: int) -> np.ndarray:
    """Powers 0 .. n-1 of the base modulo the prime, at least."""
    table = _powers.get((base, prime), np.ones(1, np.uint64))
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), prime)) % np.uint64(prime)])
    _powers[base, prime] = table
    return table


class PrefixHashes:
    """Hashes of all prefixes of a text, in code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.prefixes = []
        for base, prime in zip(BASES, PRIMES):
            terms = codes * _power_table(base, prime, len(codes))[:len(codes)] % np.uint64(prime)
            self.prefixes.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(prime)]))

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """The hash of a span; equal spans have equal hashes wherever they lie."""
        return tuple((int(p[end]) - int(p[start])) * pow(base, -start, prime) % prime
                     for p, base, prime in zip(self.prefixes, BASES, PRIMES))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points agree from the two positions on, by binary search."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def short_spans(self) -> np.ndarray:
        """Mixed hashes of all spans of ``SPAN`` code points; a shorter text is one span."""
        if not self.length:
            return np.zeros(0, np.uint64)
        size = min(SPAN, self.length)
        n = self.length - size + 1
        found = []
        for p, base, prime in zip(self.prefixes, BASES, PRIMES):
            lift = _power_table(pow(base, -1, prime), prime, n)[:n]
            found.append((p[size:] + np.uint64(prime) - p[:n]) % np.uint64(prime) * lift % np.uint64(prime))
        return mix(found[0] << np.uint64(32) | found[1])


def _sketch(spans: np.ndarray) -> np.ndarray:
    """The smallest hash in each slot, shortened to 16 bits; 0 marks a slot without a span."""
    least = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, (spans & np.uint64(SLOTS - 1)).astype(np.intp), spans >> np.uint64(6))
    shortened = least % np.uint64(65535) + np.uint64(1)
    return np.where(least == np.iinfo(np.uint64).max, 0, shortened).astype(">u2")


def _fingerprint(length: int, whole: tuple[int, ...], spans: np.ndarray) -> str:
    return f"{length:08x}{whole[0]:08x}{whole[1]:08x}{_sketch(spans).tobytes().hex()}"


def fingerprint(text: str) -> str:
    """Length and hash of the whole text, then the sketch of its short spans, as hex digits."""
    hashes = PrefixHashes(text)
    return _fingerprint(hashes.length, hashes.span(0, hashes.length), hashes.short_spans())


def likeness(a: str, b: str) -> float:
    """The share of their short spans that two fingerprinted texts have in common, 0 to 1.

    The slots estimate the Jaccard similarity j of the sets of short spans; 2j / (1 + j) is the
    shared part of two texts. Equal texts give 1, two empty ones as well.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f[24:]), ">u2") for f in (a, b))
    used = (x > 0) | (y > 0)
    j = float((x == y)[used].mean()) if used.any() else 0.0
    return 2 * j / (1 + j)


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double, next_agrees long")
_EDGES = COMPARED + ", part int, edge string, text string"


class _Document:
    """A text with its prefix hashes and short spans, each computed once."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.hashes = PrefixHashes(self.text)
        self.spans = self.hashes.short_spans()
        self.fingerprint = _fingerprint(self.hashes.length, self.hashes.span(0, self.hashes.length), self.spans)

    def compared(self, following: _Document) -> tuple:
        """This document beside its next one and beside itself with the next one spliced in.

        The spliced text's hash comes from two prefix hashes, and its short spans are those of
        the two parts and the few across the seam.
        """
        n = self.hashes.length
        kept, added = n - n // 2, min(n // 2, following.hashes.length)
        edited = self.text[:kept] + following.text[:added]
        if kept >= SPAN and added >= SPAN:
            whole = tuple((int(p[kept]) + int(q[added]) * pow(base, kept, prime)) % prime
                          for p, q, base, prime in zip(self.hashes.prefixes, following.hashes.prefixes, BASES, PRIMES))
            seam = PrefixHashes(edited[kept - SPAN + 1:kept + SPAN - 1]).short_spans()
            spans = np.concatenate([self.spans[:kept - SPAN + 1], seam, following.spans[:added - SPAN + 1]])
            edited_fingerprint = _fingerprint(kept + added, whole, spans)
        else:
            edited_fingerprint = fingerprint(edited)
        return (n, hashlib.sha256(edited.encode()).hexdigest(), self.fingerprint, edited_fingerprint,
                likeness(self.fingerprint, edited_fingerprint), likeness(self.fingerprint, following.fingerprint),
                self.hashes.common_extension(0, following.hashes, 0))


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
    return frame.astype({c: "Int64" for c in ("doc_id", "n_chars", "next_agrees", "part") if c in frame})


def _compare_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each document of a sorted partition with the following one.

    The first and the last text are handed on, since their partners lie in other partitions.
    """
    part, held = TaskContext.get().partitionId(), None
    blank = (None,) * 7
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            document = _Document(text)
            if held is None:
                rows.append((doc_id, *blank, part, "first", document.text))
            else:
                rows.append((held[0], *held[1].compared(document), part, None, None))
            held = doc_id, document
        yield _frame(rows, _EDGES)
    if held is not None:
        yield _frame([(held[0], *blank, part, "last", held[1].text)], _EDGES)


def _compare_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield _frame([(i, *_Document(a).compared(_Document(b)))
                      for i, a, b in zip(batch["doc_id"], batch["text"], batch["next_text"])], COMPARED)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and its text after an edit that splices in the next document.

    ``docs`` has doc_id and text; other columns are ignored. The next document is the one with
    the next smaller id, after the smallest the largest; a lone document is its own next one. The
    edit replaces the second half of the text (rounded down) by as many leading code points of
    the next text, or all it has. Null texts count as empty. Rows with equal ids follow each
    other in any order. ``next_agrees`` is the length of the longest common prefix with the next.

    Texts move once, into partitions by id; only the first and last text of each partition are
    kept for a second look. A task holds two texts at a time.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").desc())
    compared = saved(ordered.sortWithinPartitions(F.col("doc_id").desc()).mapInPandas(_compare_sorted, _EDGES),
                     "fingerprints")
    first = compared.filter("edge = 'first'").select("part", F.col("text").alias("next_text"))
    # one number per partition that has rows: where the following partition starts
    order = first.select(
        F.coalesce(F.lag("part").over(Window.orderBy("part")), F.max("part").over(Window.partitionBy())).alias("before"),
        "part")
    edges = (compared.filter("edge = 'last'").select(F.col("part").alias("before"), "doc_id", "text")
             .join(order, "before").join(first, "part"))
    return (compared.filter("edge is null").select([c.split()[0] for c in COMPARED.split(", ")])
            .unionByName(edges.select("doc_id", "text", "next_text").mapInPandas(_compare_edges, COMPARED)))
