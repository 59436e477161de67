"""Pack documents into training sequences of several lengths.

Documents are tokenized and cut into whole windows of the longest context; what is left of each
is routed to the shortest context that holds it. The contexts are packed from the longest down:
a piece opens a window, shorter pieces that fit go into its gap, and the last gap is closed by
cutting a piece to measure. All contexts are powers of two, so full windows need no padding.
Each Spark task packs the documents of its own input split, a pool at a time, so nothing is
shuffled and memory doesn't depend on the number of documents.
"""

from __future__ import annotations

import heapq
import itertools
import struct
import unicodedata
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

CONTEXTS = (2048, 1024, 512, 256)
POOL_TOKENS = 2_000_000
STEP_TOKENS = 65_536
CACHED_WORDS = 500_000

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long, step_id long")

_PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_rest = [b for b in range(256) if b not in set(_printable)]
# byte-level vocabularies write each byte as a printable character
_BYTE_CHARS = {**{b: b for b in _printable}, **{b: 256 + k for k, b in enumerate(_rest)}}


class WordEncoder:
    """Token ids of whole texts, a word at a time with a bounded memory of words seen.

    The tokenizer's vocabulary ends tokens at white space, so a text's ids are its words' ids in
    a row. A word in Latin letters goes straight to the vocabulary's merges; any other word goes
    through the whole tokenizer.
    """

    def __init__(self, tokenizer_file: str, cached_words: int = CACHED_WORDS):
        self.cached_words = cached_words
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.recent: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}  # letters or punctuation within words

    def _new_word(self, word: str) -> bytes:
        if max(word) < "ɐ" and "<|" not in word:
            if not word.isascii():
                word = unicodedata.normalize("NFC", word)
            return b"".join([self.parts.get(part) or self._new_part(part) for part in _PRE_TOKEN.findall(word.lower())])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _new_part(self, part: str) -> bytes:
        tokens = self.model.tokenize(part.encode().decode("latin-1").translate(_BYTE_CHARS))
        if len(self.parts) > self.cached_words // 2:
            self.parts.clear()
        self.parts[part] = ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        known = self.recent
        for word in set(words).difference(known):
            found = self.older.get(word)
            known[word] = self._new_word(word) if found is None else found
        encoded = b"".join(map(known.__getitem__, words))
        if len(known) > self.cached_words // 2:
            self.older, self.recent = known, {"": b""}
        return encoded


class _Pool:
    """Pieces of tokenized documents that wait for a window, by length within each context."""

    def __init__(self, contexts: tuple[int, ...]):
        self.contexts = contexts
        self.waiting: dict[int, list[tuple[int, int, int]]] = {c: [] for c in contexts}

    def add(self, doc: int, start: int, length: int) -> None:
        if length:
            tier = min(c for c in self.contexts if c >= length)
            insort(self.waiting[tier], (length, doc, start))

    def take(self, most: int) -> tuple[int, int, int] | None:
        """The longest waiting piece of at most so many tokens, else the start of a longer one."""
        for context in self.contexts:
            pieces = self.waiting[context]
            if at := bisect_right(pieces, (most, float("inf"), 0)):
                return pieces.pop(at - 1)
        for context in reversed(self.contexts):
            if self.waiting[context]:
                length, doc, start = self.waiting[context].pop(0)
                self.add(doc, start + most, length - most)
                return most, doc, start
        return None

    def windows(self) -> Iterator[list[tuple[int, int, int]]]:
        """Full windows, the longest context first; the last rest is cut at powers of two."""
        for context in self.contexts:
            while self.waiting[context]:
                left = sum(p[0] for p in itertools.chain(*self.waiting.values())) if self._few() else context
                room = context if left >= context else 1 << (left.bit_length() - 1)
                window = []
                while room and (piece := self.take(room)):
                    window.append(piece)
                    room -= piece[0]
                yield window

    def _few(self) -> bool:
        return sum(map(len, self.waiting.values())) <= max(self.contexts)


def pack_pool(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS,
              step_tokens: int = STEP_TOKENS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences of (length, document, start) pieces for documents of these lengths, with the
    training step of each.

    Sequences are dealt to steps from the longest down, always to the step with the fewest
    tokens, so that the steps of a pool do about equal work.
    """
    longest = contexts[0]
    pool, sequences = _Pool(contexts), []
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        sequences += [[(longest, doc, start)] for start in range(0, whole, longest)]
        pool.add(doc, whole, length - whole)
    sequences += pool.windows()
    sequences.sort(key=lambda s: -sum(p[0] for p in s))
    steps = [(0, k) for k in range(max(1, round(sum(lengths) / step_tokens)))]
    dealt = []
    for sequence in sequences:
        tokens, step = heapq.heappop(steps)
        heapq.heappush(steps, (tokens + sum(p[0] for p in sequence), step))
        dealt.append((step, sequence))
    return dealt


def _pools(batches: Iterable[pd.DataFrame], encoder: WordEncoder,
           end: bytes) -> Iterator[tuple[list, list[bytes]]]:
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id)
            texts.append(encoder.encode(text or "") + end)
            held += len(texts[-1]) // 4
            if held >= POOL_TOKENS:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


_encoders: dict[tuple[str, int], WordEncoder] = {}


def pack_documents(docs: DataFrame, tokenizer_file: str, contexts: tuple[int, ...] = CONTEXTS,
                   end_id: int = 1, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Cut and pack every document; one row per piece.

    ``docs`` has doc_id and text; other columns are ignored. A document's tokens are those of its
    whole text (null and empty texts have none) and then ``end_id``. Every token lies in exactly
    one piece: ``start`` counts the document's tokens before it, ``offset`` the sequence's.
    Sequences are as long as a power of two up to the first context, so none needs padding.
    A repeated row is packed as often as it comes; without rows there are no sequences.
    ``step_id`` groups sequences into training steps of about equal work. Each Python worker
    remembers the ids of up to ``cached_words`` words; fewer take less memory and more time.
    """
    if any(c & (c - 1) for c in contexts) or list(contexts) != sorted(contexts, reverse=True):
        raise ValueError("contexts must be powers of two, the longest first")
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = tokenizer_file, cached_words
        if known not in _encoders:  # kept by the worker for its next tasks
            _encoders[known] = WordEncoder(*known)
        sequence_id = step_base = TaskContext.get().partitionId() << 32
        for ids, texts in _pools(batches, _encoders[known], end):
            rows = []
            dealt = pack_pool([len(t) // 4 for t in texts], contexts)
            for step, sequence in dealt:
                offset, total = 0, sum(p[0] for p in sequence)
                for length, doc, start in sequence:
                    text = texts[doc]
                    rows.append((ids[doc], start, length, zlib.crc32(text[4 * start:4 * (start + length)]),
                                 len(text) // 4, sequence_id, offset, total, step_base + step))
                    offset += length
                sequence_id += 1
            step_base += 1 + max(step for step, _ in dealt)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype(
                {"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(pack, PIECES)
