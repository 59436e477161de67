"""Groups of near-duplicate documents through a token-group matrix.

A document is the set of its word shingles; equal sets count once. Each set carries a few dozen
tokens, hashes of its smallest shingles under random orders, of which similar sets share many.
Sets that share tokens are put into groups of bounded size, and a matrix keeps the union of the
tokens of each group. Two groups are opened against each other only if their unions have enough
tokens in common; there, the union of one group's shingles bounds what a set of the other can
share, and the sets that pass are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prunewood.llm.tables import saved
from prunewood.llm.words import mix, runs_of_words, text_slices, words_by_text

TOKENS = 28      # two sets of similarity 0.85 share fewer than two tokens once in 30 million
PER_TOKEN = 4    # smallest shingles that make up a token
SHARED = 2       # tokens that the unions of two groups must share
GROUP_SIZE = 256

_orders = np.random.RandomState(85).randint(1, 1 << 62, (2, TOKENS * PER_TOKEN)).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def set_tokens(shingles: np.ndarray) -> np.ndarray:
    """The tokens of a set: each hashes the smallest shingles under four random orders."""
    least = np.full(TOKENS * PER_TOKEN, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        ordered = shingles[start:start + 2048, None] * _orders[0]
        ordered ^= ordered >> np.uint64(32)
        np.minimum(least, ordered.min(0), out=least)
    token = np.arange(TOKENS, dtype=np.uint64)
    for smallest in least.reshape(TOKENS, PER_TOKEN).T:
        token = mix(token * _orders[1, 0] + smallest)
    return token


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    words, of_text = words_by_text(texts)
    return [runs_of_words(words[a:b], size) for a, b in zip(of_text[:-1], of_text[1:])]


def _signed(values: list[np.ndarray]) -> pa.Array:
    return pa.array([v.view(np.int64) for v in values], pa.list_(pa.int64()))


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = _shingle_sets(batch.column("text"), size)
            keys = [int(mix(np.array([np.bitwise_xor.reduce(mix(s)) + np.uint64(len(s))])).view(np.int64)[0])
                    if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                 _signed([set_tokens(s) if len(s) else s for s in sets])],
                ["doc_id", "n_shingles", "set_key", "tokens"])
    return describe


def _contents(size: int):
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key"), _signed(_shingle_sets(batch.column("text"), size))], ["set_key", "shingles"])
    return contents


def linked_sets(asked: list[np.ndarray], group: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs (number in ``asked``, number in ``group``) of sets that are similar enough.

    Only shingles that the group's union has count towards a set's bound. Of a set's links the
    ones that join what is joined already are left out, so there are fewer than there are sets.
    """
    union, at = np.unique(np.concatenate(group), return_inverse=True)
    order = np.argsort(at, kind="stable")
    owner = np.repeat(np.arange(len(group)), [len(s) for s in group])[order]
    begin = np.r_[0, np.cumsum(np.bincount(at, minlength=len(union)))]
    sizes = np.array([len(s) for s in group])
    root = list(range(len(asked) + len(group)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    pairs = []
    for number, shingles in enumerate(asked):
        place = np.minimum(np.searchsorted(union, shingles), len(union) - 1)
        place = place[union[place] == shingles]
        if 100 * len(place) < percent * len(shingles):
            continue
        lengths = begin[place + 1] - begin[place]
        postings = np.repeat(begin[place] - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        common = np.bincount(owner[postings], minlength=len(group))
        for other in np.flatnonzero(100 * common >= percent * (len(shingles) + sizes - common)):
            a, b = find(number), find(len(asked) + int(other))
            if a != b:
                root[a] = b
                pairs.append((number, int(other)))
    return pairs


def _open_groups(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each pair of groups (one, other), as (a, b) with a > b."""
    def solve(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        found = linked_sets(list(one["shingles"]), list(other["shingles_"]), percent) if len(one) and len(other) else []
        a = one["set_key"].to_numpy()[[p[0] for p in found]] if found else np.zeros(0, np.int64)
        b = other["set_key_"].to_numpy()[[p[1] for p in found]] if found else np.zeros(0, np.int64)
        return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})[a != b]

    left = pairs.join(members, F.col("one") == F.col("group")).select("one", "other", "set_key", "shingles")
    right = pairs.join(members, F.col("other") == F.col("group")).select(
        F.col("one").alias("one_"), F.col("other").alias("other_"), F.col("set_key").alias("set_key_"),
        F.col("shingles").alias("shingles_"))
    return left.groupBy("one", "other").cogroup(right.groupBy("one_", "other_")).applyInPandas(solve, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): the smallest node that each node reaches.

    Every round hangs a node's larger neighbours, then its smaller ones, on the smallest, until
    all links point to the components' smallest nodes. Only distinct links are kept.
    """
    links = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = saved(larger.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(least.select("a", "m")).distinct(), "links")
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under links between similar shingle sets.

    Two documents are linked if their sets of ``shingle_words``-word shingles share at least
    ``percent`` % of their union. Returns doc_id, n_shingles and component_id, the smallest doc_id
    that links reach. ``docs`` has doc_id and text. A text shorter than a shingle is one shingle;
    null, empty and blank texts have none and stay alone. Repeated rows fall together like any
    copies, and each comes back. Links are compared exactly; that a link is never looked at has
    the chance stated at ``TOKENS``, for the least similar pairs.
    """
    docs = docs.select("doc_id", "text")
    described = saved(docs.mapInArrow(_describe(shingle_words),
                                      "doc_id long, n_shingles long, set_key long, tokens array<long>"), "shingle-sets")
    sets = described.filter("set_key is not null")
    first = sets.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    tokens = (sets.join(first, ["set_key", "doc_id"], "left_semi")
              .select("set_key", F.explode("tokens").alias("token")))
    heads = tokens.groupBy("token").agg(F.min("set_key").alias("head"), F.max("set_key").alias("last")).filter("head < last")
    shared = saved(tokens.join(heads.drop("last"), "token").distinct(), "shared-tokens")

    grouped = shared.groupBy("set_key").agg(F.min("head").alias("head"))
    sizes = grouped.groupBy("head").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("parts"))
    groups = saved(grouped.join(sizes, "head").select(
        "set_key", "head", F.pmod(F.xxhash64("set_key"), "parts").alias("part"))
        .withColumn("group", F.xxhash64("head", "part")), "groups")
    members = saved(docs.join(first.join(groups, "set_key"), "doc_id").select("set_key", "text").dropDuplicates(["set_key"])
                    .mapInArrow(_contents(shingle_words), "set_key long, shingles array<long>")
                    .join(groups.select("set_key", "group"), "set_key"), "group-members")

    # inside each group and along the parts of a large one: linear in the number of sets
    parts = groups.select("head", "part", "group").distinct()
    along = parts.join(parts.select("head", (F.col("part") - 1).alias("part"), F.col("group").alias("other")), ["head", "part"])
    near = parts.select(F.col("group").alias("one"), F.col("group").alias("other")).union(along.select("group", "other"))
    links = saved(_open_groups(near, members, percent), "links")
    reached = connected_components(links)

    # the matrix: which tokens each group has; groups that are one component already stay closed
    matrix = shared.join(groups, "set_key").select("token", "group").distinct()
    state = (groups.join(reached, F.col("set_key") == F.col("node"), "left")
             .groupBy("group").agg(F.min(F.coalesce("component", "set_key")).alias("low"),
                                   F.max(F.coalesce("component", "set_key")).alias("high")))
    pairs = (matrix.select("token", F.col("group").alias("one"))
             .join(matrix.select("token", F.col("group").alias("other")), "token").filter("one < other")
             .groupBy("one", "other").agg(F.count("*").alias("common")).filter(F.col("common") >= SHARED)
             .join(state.select(F.col("group").alias("one"), "low", "high"), "one")
             .join(state.select(F.col("group").alias("other"), F.col("low").alias("low_"), F.col("high").alias("high_")), "other")
             .filter(F.least("low", "low_") < F.greatest("high", "high_")).select("one", "other"))
    links = links.union(_open_groups(saved(pairs, "group-pairs"), members, percent))

    reached = connected_components(links.union(reached.select("node", "component")))
    with_set = described.join(reached, F.col("set_key") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_key").alias("component"))
    smallest = (with_set.filter("component is not null").groupBy(F.col("component").alias("of"))
                .agg(F.min("doc_id").alias("smallest")))
    return with_set.join(smallest, F.col("component") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
