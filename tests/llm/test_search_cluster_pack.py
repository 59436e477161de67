"""Ranked search, centroid clustering and whole-document packing against plain versions."""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from prunewood.llm import best_fit, centroids, lexical, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs, items, k=10):
    counts = [(d, collections.Counter(terms(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 10 + (90 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * ((10 ** 9 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        out += [(item, r, None if none else d, -s) for r, (s, none, d) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.fixture
def small_limits(monkeypatch):
    monkeypatch.setattr(lexical, "SHARD_POSTINGS", 300)
    monkeypatch.setattr(lexical, "BLOCK_DOCUMENTS", 3)
    monkeypatch.setattr(lexical, "SUMMARY_CELLS", 2000)
    monkeypatch.setattr(lexical, "MAX_TERMS", 60)


def test_ranking_equals_scoring_every_document(spark, small_limits):
    random = np.random.RandomState(5)
    texts = [" ".join(f"w{int(x ** 2)}" for x in random.uniform(0, 15, random.randint(1, 80))) for _ in range(300)]
    # made-up texts with separators, other alphabets, copies and a very long one
    texts += [None, "", "...", "W3,w5-w7_w3\x7fÄrger ärger", texts[0], texts[0], "w1 " * 50_000]
    docs = [*((i if i != 7 else None, t) for i, t in enumerate(texts)), (3, texts[3])]
    items = [(1, texts[0]), (2, "w1 w2 w3"), (3, None), (4, "nothing"), (5, "Ärger! W200"), (6, texts[9]), (6, texts[10])]
    items = [(i, t) for i, t in items]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(2)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = sorted(map(tuple, lexical.rank_documents(spark, table, asked).collect()), key=str)
    assert found == sorted(plain_ranking(docs, items), key=str)


def test_ranking_of_the_stored_items(spark, sf0001):
    found = queries.documents_for_items(spark, sf0001)
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(docs, items))


def test_ranking_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical.rank_documents(spark, docs, items).count() == 0
    assert lexical.rank_documents(spark, docs, items.limit(0)).count() == 0


def plain_clusters(vectors, k, rounds, width):
    kept = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in vectors
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in order[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middle))
    for _ in range(rounds):
        groups = collections.defaultdict(list)
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        middle = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if groups[c] else m for c, m in enumerate(middle)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = collections.Counter()
    for _, c, d in found:
        inertia[c] += d
    return [(i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest())
            for i, c, d in found]


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_clusters_equal_a_plain_version(spark, rounds):
    random = np.random.RandomState(rounds)
    vectors = [(i, (random.randn(6) + 4 * (i % 3)).tolist()) for i in range(200)]
    vectors += [(200, None), (201, [1.0] * 5), (202, [float("nan")] * 6), (203, [None] * 6), (204, [float("inf")] * 6),
                vectors[5], (205, vectors[5][1]), (206, [0.0] * 6), (207, [-0.0] * 6)]
    table = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<double>, cluster int").repartition(3)
    found = centroids.cluster_vectors(table, rounds=rounds, width=6)
    assert sorted(map(tuple, found.collect())) == sorted(plain_clusters(vectors, 8, rounds, 6))


def test_clusters_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert {r["cluster"] for r in centroids.cluster_vectors(table, width=2).collect()} == {0}
    assert centroids.cluster_vectors(table, width=3).count() == 0


def test_each_piece_goes_where_the_squares_become_smallest():
    random = np.random.RandomState(3)
    lengths = random.randint(1, 33, 200)
    sequence, offset = best_fit.place(lengths, 32)
    gaps = []
    squares = lambda: sum(n * n for g, n in collections.Counter(gaps).items() if g)
    for piece in np.argsort(-lengths, kind="stable"):
        s, number = int(lengths[piece]), int(sequence[piece])
        options = []
        for i, g in enumerate(gaps):
            if g >= s:
                gaps[i] = g - s
                options.append(squares())
                gaps[i] = g
        assert (number == len(gaps)) == (not options)
        if not options:
            gaps.append(32)
        assert offset[piece] == 32 - gaps[number]
        gaps[number] -= s
        assert not options or squares() == min(options)


def test_whole_documents_are_packed_and_read_back(spark):
    texts = [None, "", "Déjà vu, don't 12", "word " * 5000, "x", "x"] + ["some words " * n for n in range(1, 60)]
    table = spark.createDataFrame([(i if i != 4 else None, t, 1) for i, t in enumerate(texts)],
                                  "doc_id long, text string, piece int").repartition(2)
    rows = best_fit.pack_whole(table, queries.tokenizer_file()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[i if i != 4 else None], key=lambda r: r["start"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert [(r["start"], r["length"]) for r in pieces] == [(a, min(2048, len(ids) - a)) for a in range(0, len(ids), 2048)]
        assert [r["ids_crc32"] for r in pieces] == [zlib.crc32(ids[a:a + 2048].tobytes()) for a in range(0, len(ids), 2048)]
    for parts in by_sequence.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist()
        assert sum(p[1] for p in parts) <= 2048
    tokens = sum(r["length"] for r in rows)
    assert len(by_sequence) <= tokens / 2048 + 2 * 2  # two tasks
    assert best_fit.pack_whole(table.limit(0), queries.tokenizer_file()).count() == 0
