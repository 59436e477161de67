"""Licence notices by a trained paragraph classifier.

A paragraph is a line of a text; lines without an empty one between them are also read together, so
a notice may be wrapped. Word pairs and single words are the sparse features of one
logistic regression per licence family. The families' examples are made from known notices, whole,
shortened and with strange words between; ordinary paragraphs of the corpus and scrambled notices
are the examples of the unknown class. Scores are calibrated on examples that the model hasn't
seen, and a prediction counts only if the paragraph also has most of a known notice's word pairs,
one that no other family has among them. A paragraph that grants a licence in the usual words, but
none of these families, is a notice of an unknown licence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prunewood.llm.linear import SparseRows, fit_logistic
from prunewood.llm.words import find_words, mix, text_slices, utf8

# names of the families, as notices of the form "licensed under ..." and identifier lines give them
NAMES = {
    "agpl": ("the GNU Affero General Public License, version 3", "the AGPL version 3 or later", "AGPL 3.0 or later"),
    "apache": ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"),
    "artistic": ("the Artistic License 2.0", "Artistic 2.0"),
    "boost": ("the Boost Software License, Version 1.0", "BSL 1.0"),
    "bsd": ("the BSD 3-Clause License", "the BSD 2-Clause License", "the BSD License", "BSD 3-Clause", "BSD 2-Clause"),
    "cc": ("CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "a Creative Commons Attribution 4.0 International License",
           "a Creative Commons Attribution-ShareAlike 3.0 Unported License"),
    "cc0": ("CC0 1.0 Universal", "CC0 1.0"),
    "cddl": ("the Common Development and Distribution License, Version 1.0", "CDDL 1.0"),
    "epl": ("the Eclipse Public License, version 2.0", "the Eclipse Public License v. 2.0", "EPL 2.0"),
    "eupl": ("the European Union Public Licence, version 1.2", "EUPL 1.2"),
    "gpl": ("the GNU General Public License, version 3", "the GPL version 2 or later", "GPL 3.0 or later"),
    "isc": ("the ISC License", "ISC"),
    "lgpl": ("the GNU Lesser General Public License, version 3", "the LGPL version 2 or later", "LGPL 3.0 or later"),
    "mit": ("the MIT License", "MIT"),
    "mpl": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL 2.0"),
    "ofl": ("the SIL Open Font License, Version 1.1", "OFL 1.1"),
    "unlicense": ("the Unlicense", "Unlicense"),
    "zlib": ("the zlib License", "Zlib"),
}
# sentences of the licence texts and of longer notices
SENTENCES = {
    "agpl": ("it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",),
    "apache": ("you may not use this file except in compliance with the License",),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "cc0": ("has waived all copyright and related or neighboring rights to this work",),
    "epl": ("are made available under the terms of the Eclipse Public License",),
    "gpl": ("it under the terms of the GNU General Public License as published by the Free Software Foundation",),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "lgpl": ("it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",),
    "mit": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
    "zlib": ("Permission is granted to anyone to use this software for any purpose, including commercial applications",),
}
NOTICES = {family: (*(f"{how} {name}" for name in names for how in ("Licensed under", "Released under")),
                    *(f"SPDX License Identifier {name}" for name in names if not name.startswith(("the ", "a "))),
                    *(name.removeprefix("the ").removeprefix("a ") for name in names if len(name.split()) > 2),  # titles
                    *SENTENCES.get(family, ()))
           for family, names in NAMES.items()}
UNKNOWN = "unknown"     # notices of no family above
GRANTS = ("licensed under", "licenced under", "released under", "distributed under", "published under",
          "available under", "terms of", "license identifier")
LICENCE_WORDS = ("license", "licence", "licensed", "licenced")
CORPUS_EXAMPLES = 200   # documents whose paragraphs serve as ordinary ones
VARIANTS = 30
MATCH = 0.6             # share of a notice's word pairs that confirms a prediction

_alphanumeric = np.zeros(256, bool)
_alphanumeric[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_to_space = np.where(_alphanumeric, np.arange(256), 0x20).astype(np.uint8)


def paragraph_features(texts: pa.Array, wrapped: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Paragraph and hash of each word and word pair; the pairs come first. Then the number of
    pairs, as an array of one, and the text that each paragraph belongs to.

    A paragraph has the number of its first line; ``wrapped`` ones go on to the next line without words."""
    data, offsets = utf8(texts)
    bounds = np.union1d(offsets, np.flatnonzero(data == 0x0A) + 1)
    starts, _, words = find_words(_to_space[data], bounds)
    paragraph = np.searchsorted(bounds, starts, "right") - 1
    text_of = np.searchsorted(offsets, bounds, "right") - 1
    if wrapped and len(paragraph):
        first = np.r_[True, (np.diff(paragraph) > 1) | (np.diff(text_of[paragraph]) > 0)]
        paragraph = paragraph[first][np.cumsum(first) - 1]
    same = paragraph[1:] == paragraph[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[same]
    return (np.concatenate([paragraph[:-1][same], paragraph]), np.concatenate([pairs, words]),
            np.array([len(pairs)]), text_of)


@dataclass
class NoticeModel:
    """Families, the features of their notices, weights, calibration, and each notice's pairs."""

    families: list[str]
    vocabulary: np.ndarray
    weights: list[np.ndarray]
    calibration: list[np.ndarray]
    notices: np.ndarray  # notice x feature: 1 for the notice's own word pairs
    family_of: np.ndarray
    own_pairs: np.ndarray  # family x feature: pairs that only this family's notices have
    grants: np.ndarray     # features that say that a licence is given
    licence_words: np.ndarray

    def known(self, texts: pa.Array, wrapped: bool = False) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Paragraphs with at least one known word pair: numbers, their features, their texts."""
        paragraph, feature, pairs, text_of = paragraph_features(texts, wrapped)
        at = np.minimum(np.searchsorted(self.vocabulary, feature), len(self.vocabulary) - 1)
        found = self.vocabulary[at] == feature
        chosen = np.unique(paragraph[:pairs[0]][found[:pairs[0]]])
        found &= np.isin(paragraph, chosen)
        keys = np.unique(paragraph[found] * len(self.vocabulary) + at[found])
        owner = keys // len(self.vocabulary)
        rows = np.split(keys % len(self.vocabulary), np.searchsorted(owner, chosen[1:])) if len(chosen) else []
        return chosen, rows, text_of[chosen]

    def predict(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Family number, its chance beside the other families and the unknown class, and how
        much of the best notice of that family is there; none without a pair of its own."""
        data = SparseRows(rows, len(self.vocabulary))
        odds = np.column_stack([np.exp(np.clip(c[0] * data.scores(w) + c[1], -30, 30))
                                for w, c in zip(self.weights, self.calibration)])
        chance = odds / (1 + odds.sum(1, keepdims=True))
        family = chance.argmax(1)
        match = np.zeros(len(rows))
        for number, row in enumerate(rows):
            own = self.notices[self.family_of == family[number]]
            if self.own_pairs[family[number], row].any():
                match[number] = (own[:, row].sum(1) / own.sum(1)).max()
        return family, chance[np.arange(len(rows)), family], match

    def grants_licence(self, row: np.ndarray) -> bool:
        """Whether a paragraph with these features gives a licence, whichever it is."""
        return bool(np.isin(row, self.grants).any() and np.isin(row, self.licence_words).any())


def _ordinary_paragraphs(docs: DataFrame, model: NoticeModel) -> list[np.ndarray]:
    """The known features of the paragraphs of ``CORPUS_EXAMPLES`` whole documents, each set once."""
    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(model.known(batch.column("text"))[1], pa.list_(pa.int64()))], ["known"])

    chosen = docs.select("doc_id").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(CORPUS_EXAMPLES)
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
             .mapInArrow(known, "known array<long>").distinct().collect())
    return [np.array(features, np.int64) for features in sorted(row["known"] for row in found)]


def fit_notice_model(docs: DataFrame) -> NoticeModel:
    """Train on the known notices and on paragraphs of ``CORPUS_EXAMPLES`` documents, chosen by id hash."""
    families = sorted(NOTICES)
    notices = [(families.index(f), n) for f in families for n in NOTICES[f]]
    paragraph, feature, pairs, _ = paragraph_features(pa.array([n for _, n in notices]))
    _, grant, grant_pairs, _ = paragraph_features(pa.array(GRANTS))
    licence_words = paragraph_features(pa.array(LICENCE_WORDS))[1]
    vocabulary = np.unique(np.concatenate([feature, grant[:grant_pairs[0]], licence_words]))
    own = np.zeros((len(notices), len(vocabulary)))
    own[paragraph[:pairs[0]], np.searchsorted(vocabulary, feature[:pairs[0]])] = 1
    family_of = np.array([f for f, _ in notices])
    has = np.array([own[family_of == f].any(0) for f in range(len(families))])
    model = NoticeModel(families, vocabulary, [], [], own, family_of, has & (has.sum(0) == 1),
                        np.searchsorted(vocabulary, grant[:grant_pairs[0]]), np.searchsorted(vocabulary, licence_words))

    random = np.random.RandomState(7)
    texts, labels = [], []
    for family, notice in notices:
        words = notice.split()
        for k in range(VARIANTS):
            length = random.randint(min(len(words), max(3, int(0.7 * len(words)))), len(words) + 1)
            start = random.randint(0, len(words) - length + 1)
            strange = [f"x{w}" for w in random.randint(0, 1000, random.randint(0, 12))]
            texts += [" ".join([*strange, *words[start:start + length]]), " ".join([*random.permutation(words), *strange])]
            labels += [family, -1]
    chosen, rows, _ = model.known(pa.array(texts))
    ordinary = _ordinary_paragraphs(docs, model)
    rows += ordinary
    label = np.r_[np.array(labels)[chosen], np.full(len(ordinary), -2)]
    # a part of a notice that leaves out what is the family's own could be any licence's
    label = np.array([-1 if f >= 0 and not model.own_pairs[f, row].any() else f for f, row in zip(label, rows)])
    # a corpus paragraph or a scrambled text that still has a notice in it is no example of the unknown class
    covered = np.array([(own[:, row].sum(1) / own.sum(1)).max() for row in rows])
    data = SparseRows(rows, len(vocabulary)).take((label >= 0) | (covered < MATCH))
    label = label[(label >= 0) | (covered < MATCH)]
    seen = np.arange(len(label)) % 3 > 0
    for family in range(len(families)):
        is_family = (label == family).astype(float)
        weights = fit_logistic(data.take(seen), is_family[seen])
        scores = data.take(~seen).scores(weights)
        model.weights.append(weights)
        model.calibration.append(fit_logistic(SparseRows([np.zeros(0, np.int64)] * len(scores), 0, scores[:, None]), is_family[~seen],
                                              steps=1000))  # until the two numbers settle
    return model


def scan_licences(docs: DataFrame, min_chance: float = 0.5) -> DataFrame:
    """Licence families named in each document's whole text.

    ``docs`` has doc_id and text. Returns one row per row of it: doc_id, families (sorted, each
    once; "unknown" for a licence of no known family; empty without notices), notices (how many
    paragraphs), chance and match of the surest notice of a known family (null without any). Null
    and empty texts have no notices.
    """
    model = fit_notice_model(docs)

    def notices(rows: list[np.ndarray]) -> list[tuple | None]:
        return [(float(chance), float(match), model.families[family]) if chance >= min_chance and match >= MATCH else None
                for family, chance, match in zip(*model.predict(rows))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found: list[list[tuple]] = [[] for _ in range(len(batch))]
            others = np.zeros(len(batch), np.int64)
            lines, rows, text_of = model.known(batch.column("text"))
            if rows:
                named, whole = notices(rows), model.known(batch.column("text"), wrapped=True)
                # the wrapped paragraph of each line; one with a line that is a notice needs no second look
                of_line = np.searchsorted(whole[0], lines, "right") - 1
                settled = np.isin(np.arange(len(whole[0])), of_line[[n is not None for n in named]])
                open_ = np.flatnonzero(~settled)
                joined = dict(zip(open_, notices([whole[1][k] for k in open_]))) if len(open_) else {}
                for k, notice in joined.items():
                    if notice:
                        found[whole[2][k]].append(notice)
                for text, row, notice, k in zip(text_of, rows, named, of_line):
                    if notice:
                        found[text].append(notice)
                    elif not joined.get(k) and model.grants_licence(row):
                        others[text] += 1
            best = [max(f, default=(None, None)) for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([sorted({x[2] for x in f} | ({UNKNOWN} if n else set())) for f, n in zip(found, others)],
                                                    pa.list_(pa.string())),
                 pa.array([len(f) + n for f, n in zip(found, others)], pa.int64()), pa.array([b[0] for b in best], pa.float64()),
                 pa.array([b[1] for b in best], pa.float64())], ["doc_id", "families", "notices", "chance", "match"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, families array<string>, notices long, chance double, match double")
