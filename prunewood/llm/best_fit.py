"""Pack documents whole into as few sequences as possible, by sums of squares.

The state of a packing is how many open sequences have each residual gap. A document goes where
the sum of the squares of these counts becomes smallest, which keeps a mix of gaps open and so
leaves a fitting one for most later documents. Documents are placed from the longest down, and a
new sequence is opened only if no open one has room. Each Spark task packs the documents of its
own input split: nothing is shuffled, and a task ends with a handful of sequences that aren't full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from prunewood.llm.packing import WordEncoder
from prunewood.llm.words import text_slices

SEQUENCE_TOKENS = 2048
POOL_PIECES = 1_000_000
CACHED_WORDS = 1_500_000

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def place(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there, for pieces of 1 to ``size`` tokens.

    ``count[g]`` open sequences have a gap of ``g`` tokens. A piece of ``s`` tokens moves one
    sequence from gap ``g`` to gap ``g - s``, which changes the sum of squares by
    ``2 * (count[g - s] - count[g] + 1)``, or by one less if the gap is closed; ties go to the
    smallest gap.
    """
    count = np.zeros(size + 1, np.int64)
    gaps: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        s = int(lengths[piece])
        before = count[s:]
        change = 2 * (count[:size + 1 - s] - before + 1)
        change[0] -= 1
        change[before == 0] = np.iinfo(np.int64).max
        gap = s + int(change.argmin())
        if count[gap]:
            number = gaps[gap].pop()
            count[gap] -= 1
        else:
            number, gap = opened, size
            opened += 1
        sequence[piece], offset[piece] = number, size - gap
        if gap > s:
            count[gap - s] += 1
            gaps[gap - s].append(number)
    return sequence, offset


_encoders: dict[str, WordEncoder] = {}


def pack_whole(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens; one row per piece.

    ``docs`` has doc_id and text; other columns are ignored. A document's tokens are those of its
    whole text (null and empty texts have none) and then ``end_id``. Only a document of more than
    ``size`` tokens is cut, into pieces of ``size`` and a last one with the rest. ``start`` counts
    the document's tokens before the piece, ``offset`` the sequence's. A repeated row is packed as
    often as it comes, a null id is kept, and without rows there are no sequences. A task holds
    lengths and checksums of its pieces, a million at a time, and one slice of texts.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = [c.split()[0] for c in PIECES.split(", ")]

    def packed(pool: list[tuple], first: int) -> tuple[pa.RecordBatch, int]:
        doc, piece, start, length, crc = zip(*pool)
        sequence, offset = place(np.array(length), size)
        columns = [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc)),
                   pa.array(sequence + first), pa.array(offset)]
        return pa.RecordBatch.from_arrays(columns, names), first + int(sequence.max()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _encoders:  # kept by the worker for its next tasks
            _encoders[tokenizer_file] = WordEncoder(tokenizer_file, CACHED_WORDS)
        encode = _encoders[tokenizer_file].encode
        pool, free = [], TaskContext.get().partitionId() << 32
        for batch in text_slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    pool.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if len(pool) >= POOL_PIECES:
                rows, free = packed(pool, free)
                yield rows
                pool = []
        if pool:
            yield packed(pool, free)[0]

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
