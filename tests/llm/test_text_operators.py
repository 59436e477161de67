"""The text operators against plain versions, on rows that the tests make up."""

import collections
import hashlib
import html
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from prunewood.llm import (fingerprints, language_model, licences, mixing, nearest, packing, pages, queries, repeats,
                           similar, toxicity, words)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, source string, n_chars string, size string"


def split(text):
    return WORD.findall((text or "").translate(LOWER))


def made_up_texts(n, seed=1, vocabulary=300, length=60):
    random = np.random.RandomState(seed)
    return [" ".join(f"w{int(x ** 2)}" for x in random.uniform(0, vocabulary ** 0.5, random.randint(1, length)))
            for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts with nulls, empty and very long ones, copies, a repeated row and clashing columns."""
    texts = made_up_texts(60)
    texts += [None, "", " \t\n", "Été déjà vu\x0bÀ", "one", "a" * 5000, "long words " * 20000, texts[3], texts[3], texts[4] + " more"]
    rows = [(i * 3, t, [None, "a", "b", "é"][i % 4], None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_words_match_the_pattern():
    texts = ["Ab  c\td", None, "", "É x", " lead", "trail ", "a" * 3_000_000 + " b", "AB c"]
    hashes, of_text = words.words_by_text(pa.array(texts))
    assert np.diff(of_text).tolist() == [len(split(t)) for t in texts]
    plain = [w for t in texts for w in split(t)]
    assert len(set(zip(plain, hashes.tolist()))) == len(set(plain)) == len(set(hashes.tolist()))


def test_prefix_hashes_compare_spans_and_extensions():
    a, b = fingerprints.PrefixHashes("xxabcabcé"), fingerprints.PrefixHashes("abcabcéz")
    assert a.span(2, 5) == a.span(5, 8) == b.span(0, 3) != b.span(1, 4)
    assert a.common_extension(2, b, 0) == 7
    assert a.common_extension(0, b, 0) == 0


def test_fingerprints_of_edited_texts(spark, odd_docs, no_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    found = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
    rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), reverse=True)
    assert len(found) == len(rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = found[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row["fingerprint"] == fingerprints.fingerprint(text)
        assert row["edited_fingerprint"] == fingerprints.fingerprint(edited)
        assert 0 <= row["near_next"] <= 1 and (edited != text or row["near_edited"] == 1)
    assert fingerprints.compare_with_next(no_docs).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    random = np.random.RandomState(3)
    vectors = [[float(x) for x in random.normal(size=4).round(2)] for _ in range(300)] + [[0.5, 0.5, 0.0, 1.0]] * 150
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None, 0.0, 0.0]), (950, [float("nan")] * 4), (1000, [2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    cells = {i: np.floor(256 * np.array([*np.float32(v), *[0] * (4 - len(v))], float)).astype(int)
             for i, v in rows if i not in (900, 901, 950)}
    expected = {(q, k + 1, i, int(cells[q] @ cells[i])) for q in cells if q % 50 == 0
                for k, i in enumerate(sorted(cells.keys() - {q}, key=lambda i: (-int(cells[q] @ cells[i]), i))[:5])}
    assert set(map(tuple, nearest.top_inner_products(table, "vec_id % 50 = 0").collect())) == expected
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the sides must meet in many partitions too
    try:
        assert set(map(tuple, nearest.top_inner_products(table, "vec_id % 50 = 0").collect())) == expected
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    few = nearest.top_inner_products(table.filter("vec_id in (0, 50)"), "vec_id % 50 = 0").collect()
    assert len(few) == 2
    assert nearest.top_inner_products(table.limit(0), "vec_id % 50 = 0").count() == 0


def test_packed_pieces_rebuild_every_text(spark, odd_docs, no_docs):
    pieces = packing.pack_documents(odd_docs, queries.tokenizer_file()).toPandas()
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    copies = collections.Counter(r["doc_id"] for r in odd_docs.select("doc_id").collect())
    for doc_id, text in {(r["doc_id"], r["text"]) for r in odd_docs.collect()}:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = pieces[pieces.doc_id == doc_id]
        assert own.length.sum() == copies[doc_id] * len(ids) and set(own.doc_tokens) == {len(ids)}
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in own.itertuples())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = int(sequence.length.sum())
        assert total <= 2048 and total & (total - 1) == 0
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    assert packing.pack_documents(no_docs, queries.tokenizer_file()).count() == 0


def test_mix_reaches_the_targets(spark, odd_docs, no_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    mix = docs.select("doc_id", "text", "source").join(mixing.mix_sources(docs), "doc_id").toPandas()
    assert (mix["size"] == mix.text.map(lambda t: len(split(t)))).all()
    mix["source"] = mix["source"].fillna("\U0010ffff")  # null comes last
    size = mix.groupby("source")["size"].sum().map(int).to_dict()
    weight = {n: 1.0 + k % 3 for k, n in enumerate(sorted(size))}
    target, left = {}, dict(weight)
    while left:  # share, stop the full ones, share again
        level = (sum(size.values()) - sum(target.values())) / sum(left.values())
        full = [n for n in left if left[n] * level > 3 * size[n]]
        target |= {n: 3.0 * size[n] for n in full} if full else {n: w * level for n, w in left.items()}
        left = {n: w for n, w in left.items() if n not in target}
    for name, rows in mix.groupby("source"):
        assert rows.target.iloc[0] == pytest.approx(target[name])
        assert rows.taken.sum() == pytest.approx(target[name], abs=2)
    assert (mix.taken <= 3 * mix["size"]).all()
    assert mixing.mix_sources(no_docs).count() == 0
    assert mixing.mixed_documents(odd_docs.dropDuplicates(["doc_id"])).columns == odd_docs.columns


def test_corpus_stages_tell_rows_with_equal_or_no_ids_apart(spark):
    """Made-up documents: copies under one id and without an id, and different texts that share an id."""
    texts = [" ".join(f"t{k}x{i}" for i in range(90)) for k in range(40)]
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(7, texts[0])] * 30 + [(None, texts[1])] * 30 + [(9, texts[2]), (None, texts[2])]
    rows += [(5, texts[3]), (5, f"{texts[4]} {passage}"), (None, f"{passage} {texts[5]}"), (None, texts[6])]
    docs = spark.createDataFrame([(i, t, "a", len(t)) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in unique.collect())
    assert kept == sorted({(i or 0, t) for i, t in rows} - {(0, texts[2])})

    cut = corpus_pipeline.cut_repeats(spark, unique, "").collect()
    assert len(cut) == 7 and sum(len(split(r["text"])) for r in cut) < 7 * 90 + 2 * 60 - 20
    own = [" ".join(w for w in split(r["text"]) if w[0] == "t") for r in cut]
    assert sorted(own) == sorted(texts[:7])

    mixed = corpus_pipeline.mix_sources(spark, docs, "")  # one source: the mix takes it as it is
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    two = docs.filter("doc_id is null").union(docs.filter("doc_id is null").withColumn("source", F.lit("b")))
    shares = {r["source"]: r["count"] for r in mixing.mixed_documents(two, (1.0, 3.0)).groupBy("source").count().collect()}
    assert 5 <= shares["a"] <= 28 and 38 <= shares["b"] <= 61  # 33 rows each, shared out as 16.5 and 49.5


def components_by_brute_force(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        w = split(text)
        sets[doc_id] = frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()
    component = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and component[a] > component[b]:
                    component[a], changed = component[b], True
    return {(d, len(s), component[d]) for d, s in sets.items()}


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(similar, "GROUP_SIZE", 8)  # so that the made-up copies fill several groups
    random, base = np.random.RandomState(5), made_up_texts(1, seed=9, length=200)[0].split() + [f"z{i}" for i in range(80)]
    near = []
    for _ in range(60):
        text = list(base)
        for place in random.randint(0, len(text), random.randint(0, 6)):
            text[place] = f"n{random.randint(1000)}"
        near.append(" ".join(text))
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.dropDuplicates(["doc_id"]).collect()]
    rows += [(1000 + i, t) for i, t in enumerate(near)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit(1))
    assert set(map(tuple, similar.near_duplicates(table, 4, 85).collect())) == components_by_brute_force(rows, 4, 85)
    assert similar.near_duplicates(no_docs).count() == 0


def test_repeated_passages_go_and_others_stay(spark, odd_docs, no_docs):
    passage = " ".join(f"p{i}" for i in range(55))
    own = [" ".join(f"d{k}x{i}" for i in range(80)) for k in range(30)]
    rows = [(k, f"{t[:200]} {passage} {t[200:]}", "keep") for k, t in enumerate(own)]
    rows += [(100, " ".join(f"c{i}" for i in range(90)), "keep"), (101, None, None), (102, "", "keep")]
    cut = {r["doc_id"]: r for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, extra string")).collect()}
    assert cut[0]["text"] == rows[0][1] and cut[100]["text"] == rows[-3][1] and cut[101]["text"] is None
    for k in range(1, 30):
        assert cut[k]["_removed"] >= 50 and all(r["first_doc_id"] < k for r in cut[k]["_runs"])
        kept = [w for w in cut[k]["text"].split() if w[0] != "p"]
        assert kept == [w for w in rows[k][1].split() if w[0] != "p"]
    assert repeats.without_repeats(odd_docs).count() == odd_docs.count()
    assert repeats.without_repeats(no_docs).count() == 0


def test_repeated_passages_go_from_end_to_end(spark):
    random = np.random.RandomState(6)

    def strange(n):  # made-up words that occur once
        return [f"q{x}" for x in random.randint(0, 1 << 60, n)]

    passages = [strange(51) for _ in range(400)]
    short = strange(25)
    rows = [(k, " ".join([*strange(40), *p, *strange(40)])) for k, p in enumerate(passages)]
    own = [(strange(random.randint(0, 60)), strange(random.randint(0, 60))) for _ in passages]
    rows += [(1000 + k, " ".join([*a, *p, *b])) for k, (p, (a, b)) in enumerate(zip(passages, own))]
    rows += [(2000 + k, " ".join([*strange(30), *short, *strange(30)])) for k in range(2)]
    cut = {r["doc_id"]: r for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(cut[k]["text"] == text for k, text in rows if not 1000 <= k < 2000)
    left = [len(cut[1000 + k]["text"].split()) - len(a) - len(b) for k, (a, b) in enumerate(own)]
    assert max(left) < 20 and np.mean(left) < 0.5
    assert all(set(a + b) <= set(cut[1000 + k]["text"].split()) for k, (a, b) in enumerate(own) if left[k] >= 0)
    assert sum(n < 0 for n in left) <= 8  # one strange word in 255 looks like its counterpart


def test_chunks_resist_an_insertion():
    random = np.random.RandomState(2)
    text = random.randint(1, 1 << 60, 500).astype(np.uint64)
    longer = np.concatenate([text[:100], text[300:301], text[100:]])
    chunks = [set(repeats._digests(t, repeats.chunk_ends(t)).tolist()) for t in (text, longer)]
    assert len(chunks[0] - chunks[1]) <= 3


def test_toxic_texts_are_found_on_held_out_rows(spark, no_docs):
    random = np.random.RandomState(4)
    texts, labels = made_up_texts(600, seed=8), []
    for i, text in enumerate(texts):  # made-up insults, two in each toxic text
        toxic = i % 5 == 0
        texts[i] = " ".join([*random.permutation(["grumble", "Snarl!", "hissing", "sneer,"])[:2], text]) if toxic else text
        labels.append((i, i % 7 > 0, toxic))
    docs = spark.createDataFrame(list(enumerate(texts)) + [(9000, None), (9001, "")], "doc_id long, text string")
    table = spark.createDataFrame(labels, "doc_id long, good boolean, toxic boolean")
    model = toxicity.fit_chain(docs, table.filter("doc_id < 400"), {"junk": ~F.col("good"), "toxic": F.col("toxic")})
    scored = toxicity.score_documents(docs, model).filter("doc_id >= 400").collect()
    wrong = [r for r in scored if (r["_chances"][1] >= model.thresholds[1]) != (r["doc_id"] < 600 and r["doc_id"] % 5 == 0)]
    assert len(scored) == 202 and len(wrong) <= 4
    untrained = toxicity.fit_chain(no_docs, table.limit(0), {"toxic": F.col("toxic")})
    assert toxicity.score_documents(docs, untrained).count() == 602


def test_licence_families(spark, no_docs):
    rows = [(1, "intro\nReleased under the MIT License.\nmore"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, ""),
            (5, "the version of the work is under the table"),
            (6, "This work is licensed under the GNU General Public License, version 3.\nLicensed under the Apache License, Version 2.0.")]
    found = {r["doc_id"]: r["families"] for r in
             licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["mit"], 2: ["cc"], 3: [], 4: [], 5: [], 6: ["apache", "gpl"]}
    assert licences.scan_licences(no_docs).count() == 0


def test_licences_of_other_and_unknown_families(spark):
    expected = {
        "Licensed under the GNU Lesser General Public License, version 3": ["lgpl"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["lgpl"],
        "This work is licensed under the GNU Affero General Public License, version 3.": ["agpl"],
        "Released under the ISC License.": ["isc"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "Distributed under the Boost Software License, Version 1.0.": ["boost"],
        "made available under the terms of the Eclipse Public License 2.0": ["epl"],
        "Licensed under the zlib License": ["zlib"],
        "// SPDX-License-Identifier: MIT": ["mit"],
        "Licensed under the Quux Community License, Version 2.0": ["unknown"],  # made up
        "The terms of the treaty were read aloud under the old oak.": [],
    }
    table = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    assert {list(expected)[r["doc_id"]]: r["families"] for r in licences.scan_licences(table).collect()} == expected


def test_licence_titles_and_wrapped_notices(spark):
    expected = {
        "Some Program\n\nApache License\nVersion 2.0, January 2004\n\nmore": ["apache"],
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": ["gpl"],
        "see below\n\nThe MIT License\n": ["mit"],
        "BSD-3-Clause": ["bsd"],
        "This work is licensed under the GNU General\nPublic License, version 3.": ["gpl"],
        "Licensed under the\n\nLast words of a story": ["unknown"],  # grants a licence without a name
    }
    table = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    assert {list(expected)[r["doc_id"]]: r["families"] for r in licences.scan_licences(table).collect()} == expected


def test_class_model_scores(spark, odd_docs, no_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    texts = {r["doc_id"]: [*split(r["text"]), None] for r in docs.collect()}
    held = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d in texts}
    count = collections.Counter(w for d, t in texts.items() if not held[d] for w in t)
    total = sum(count.values())
    for row in language_model.score_with_held_out(docs).collect():
        own = texts[row["doc_id"]]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert row["base_score"] == pytest.approx(base)
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            held[row["doc_id"]], len(own), sum(count[w] > 0 for w in own), total)
        assert row["score"] < 0
    assert language_model.score_with_held_out(no_docs).count() == 0


def test_class_model_beats_independent_words(spark, data_dir):
    scores = queries.text_scores(spark, os.path.join(data_dir, "sf0.01")).filter("held_out").agg(
        F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert scores["score"] > scores["base"]


def test_main_text_of_pages(spark):
    page = ('<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav>'
            '<div class="content"><h1>Title {0}</h1><p>First &amp; best\n <b>text</b> of {0}.<br>Next<p>Second {0}</div>'
            '<div class="cookie-notice">We use cookies</div><div id="comments"><p>Nice!</p></div><footer>&copy; x</footer></body>')
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(12)] + [(20, None, None), (21, "x", ""), (22, None, "plain <i>text")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    found = {r["page_id"]: r for r in pages.extract_main_text(table).collect()}
    assert found[3]["text"] == "Title 3\n\nFirst & best text of 3. Next\n\nSecond 3"
    assert found[3]["n_chars"] == len(found[3]["text"])
    assert (found[20]["text"], found[21]["text"], found[22]["text"]) == ("", "", "plain text")
    assert pages.extract_main_text(table.limit(0)).count() == 0


ARTICLE = "<h1>Title {0}</h1><p>First part of {0}.</p><p>Second part of {0}.</p>"
LEGAL = "All rights are reserved by the owner of this site, who takes no blame for anything. " * 5


@pytest.mark.parametrize("layout", [
    '<div class="content has-sidebar">{}</div><div class="sidebar">Seen {{0}} times</div>',
    '<form action="/"><nav>Home</nav><div class="page">{}</div><input name="q"></form>',
    '<div class="top"><a href="/">Home</a> <a href="/new">New</a></div><div class="mid">{}</div><div class="btm">Legal line</div>',
    f'<div class="a">{{}}</div><div class="b">{LEGAL}</div>',
    '<main class="no-comments">{}</main><section class="comments"><article class="comment"><p>Reader {{0}} says a lot more than that.'
    '</article></section>',
])
def test_the_template_decides_what_is_furniture(spark, layout):
    page = f"<html><head><title>T</title></head><body>{layout.format(ARTICLE)}</body></html>"
    rows = [(i, f"https://b.example/{i}", page.format(i)) for i in range(12)]
    rows += [(20 + i, f"https://copies.example/{i}", page.format("same")) for i in range(5)]  # nothing varies here
    found = {r["page_id"]: r["text"] for r in
             pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(12):
        assert found[i] == f"Title {i}\n\nFirst part of {i}.\n\nSecond part of {i}."
    assert all("Title same\n\nFirst part of same." in found[20 + i] for i in range(5))


def test_main_text_equals_the_articles_of_stored_pages(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet"))
    found = {r["page_id"]: r["text"] for r in pages.extract_main_text(table).collect()}
    for row in table.collect():
        article = re.search(r"<article>(.*)</article>", row["html"], re.S)[1]
        plain = html.unescape(re.sub(r"<[^>]*>", " ", article))
        assert found[row["page_id"]].split() == plain.split()


def test_words_move_to_the_class_that_plain_trials_find():
    random, m = np.random.RandomState(6), language_model
    words = random.randint(0, 12, 400)                     # a text of twelve words in five classes
    class_of = np.r_[random.randint(0, 5, 11), -1]         # the last word has none yet

    def table(classes):
        found = np.zeros((m.BEFORE, m.END + 1))
        for a, b in zip(words, words[1:]):
            if classes[b] >= 0 and (classes[a] >= 0):
                found[classes[a], classes[b]] += 1
        return found

    def likelihood(classes):
        found = table(classes)
        return m.xlogx(found).sum() - m.xlogx(found.sum(0)).sum() - m.xlogx(found.sum(1)).sum()

    contexts = np.zeros((12, m.SELF + 1))
    for a, b in zip(words, words[1:]):
        if a == b:
            contexts[b, m.SELF] += 1
        else:
            contexts[b, class_of[a]] += class_of[a] >= 0
            contexts[a, m.BEFORE + class_of[b]] += class_of[b] >= 0
    found = m.best_classes(contexts, table(class_of), class_of)
    for w in range(12):
        trials = [likelihood(np.r_[class_of[:w], c, class_of[w + 1:]]) for c in range(m.CLASSES)]
        assert trials[found[w]] == pytest.approx(max(trials))


def test_class_model_is_a_distribution_over_words(spark, monkeypatch):
    """The chances of all words, an unknown one and the end add up to one after any word, joined words included."""
    monkeypatch.setattr(language_model, "FREQUENT", 40)
    texts = made_up_texts(80, seed=12)
    docs = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    model, classes = language_model.fit_class_model(docs)
    counted = {r["word"]: r for r in classes.collect()}
    assert 0 < len(model.words) <= 40 < len(counted) == model.types
    assert sum(r["n"] for r in counted.values()) == model.tokens
    for before in range(language_model.BEFORE):
        total = sum((r["n"] + 0.1) * 10 ** model.chances[before, r["class"]] for r in counted.values())
        assert total + 0.1 * 10 ** model.chances[before, language_model.RARE] == pytest.approx(1)
    vocabulary = sorted({w for t in texts for w in split(t)}) + ["unheard"]
    firsts = spark.createDataFrame([(i, w, False) for i, w in enumerate(vocabulary)], "doc_id long, text string, held_out boolean")
    alone = language_model.score_texts(firsts, model, classes).agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0]
    assert 0 < alone < 1  # texts of one word each
