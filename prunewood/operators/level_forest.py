"""Grow random forests level by level from histograms of binned rows.

Rows become one byte per feature. For every open node of a tree, the rows of each bin of the features that the
node considers are counted, the nodes are split, and the rows go further down. Every tree sees all rows.

Up to ``WHOLE_BYTES`` of binned rows, a task has them all and grows its share of the trees from the first node to the
leaves, so a forest is one Spark job. Beyond that the rows are dealt to several tasks: one job per level counts, and the
counts of a tree are added up before its nodes are split. A task works on one tree at a time, so what it counts stays small
whatever the number of trees, and only counts are shuffled.

Bootstrap draws are hashes of a row's place and the tree, so nothing is stored per row and tree. The result
is stored as MLlib stores its models, which every later version can load.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prunewood.functions import quoted
from prunewood.operators.shared_trees import scatter
from prunewood.session import run_dir

CHUNK_ROWS = 50_000
WHOLE_BYTES = 100_000_000  # binned rows that a task may have to grow whole trees
BLOCK_ROWS = 1_000_000   # rows that one task counts when there are more
TASKS = 24               # up to so many tasks share a level's work on fewer rows, dealt by trees
TASK_WORK = 2_000_000    # rows times trees that are worth a task

_CHANCES = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))
_DRAWS = np.searchsorted(_CHANCES, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)

_CHUNK = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("labels", pa.binary()), ("bins", pa.binary())])
_SPLITS = pa.schema([("tree", pa.int32()), ("depth", pa.int32()),
                     *((k, pa.binary()) for k in ("gain", "feature", "right", "left_stats", "whole"))])
_COUNTS = pa.schema([("tree", pa.int32()), ("task", pa.int32()), ("counts", pa.binary())])


@dataclass(frozen=True)
class Target:
    """What is counted of the rows in a node: rows of each class, or (without class weights) moments of a number."""

    weights: tuple[float, ...] | None

    @property
    def stats(self) -> int:
        return len(self.weights) if self.weights else 3

    def weigh(self, stats: np.ndarray) -> np.ndarray:
        """Statistics (along the first axis) as MLlib keeps them in a node: weighted by class."""
        return stats * np.reshape(self.weights, (-1, *[1] * (stats.ndim - 1))) if self.weights else stats

    @property
    def kind(self) -> type:
        """How a label is stored."""
        return np.uint8 if self.weights else np.float64

    def rows(self, stats: np.ndarray) -> np.ndarray:
        return stats.sum(0) if self.weights else stats[0]

    def weight(self, stats: np.ndarray) -> np.ndarray:
        return self.weigh(stats).sum(0) if self.weights else stats[0]

    def loss(self, stats: np.ndarray) -> np.ndarray:
        """Gini impurity or variance, times the weight of the rows."""
        if self.weights:
            parts = self.weigh(stats)
            whole = parts.sum(0)
            return whole - (parts * parts).sum(0) / np.maximum(whole, 1e-300)
        return np.maximum(stats[2] - stats[1] ** 2 / np.maximum(stats[0], 1), 0)

    def order(self, stats: np.ndarray) -> np.ndarray:
        """A number per bin by which categories are put in order: the share of the node's largest class, or the mean."""
        if self.weights:
            parts = self.weigh(stats)
            largest = parts.sum(-1).argmax(0)
            return np.take_along_axis(parts, largest[None, :, None], 0)[0] / np.maximum(parts.sum(0), 1e-300)
        return stats[1] / np.maximum(stats[0], 1)


class Tree:
    """A growing tree: per node its feature (-1: none), first child, and the bins that go to the second one."""

    def __init__(self, bins: int):
        self.feature, self.child = np.full(1, -1), np.zeros(1, np.int64)
        self.right = np.zeros((1, bins), np.uint8)
        self.open, self.chosen = np.zeros(1, np.int64), np.zeros((1, 0), np.int64)


# ---------------------------------------------------------------- rows

def categories(prepared: DataFrame, features: str) -> dict[int, int]:
    """The number of categories of each nominal feature, by its position."""
    attributes = prepared.schema[features].metadata.get("ml_attr", {}).get("attrs", {})
    return {a["idx"]: len(a["vals"]) if "vals" in a else int(a["num_vals"])
            for a in attributes.get("nominal", []) if "vals" in a or "num_vals" in a}


def thresholds(vectors: DataFrame, size: int, nominal: dict[int, int], bins: int) -> list[np.ndarray]:
    """Up to ``bins - 1`` cuts per feature: between all its values if these are few, else at equal shares of the rows."""
    numbers = [i for i in range(size) if i not in nominal]
    cuts = [np.zeros(0)] * size
    if not numbers:
        return cuts
    value = {i: F.col("x")[i] for i in numbers}
    counts = vectors.agg(*[F.approx_count_distinct(value[i]) for i in numbers]).first()
    few = {i for i, n in zip(numbers, counts) if n <= 0.8 * bins}
    shares = [i / bins for i in range(1, bins)]
    found = vectors.agg(*[F.collect_set(value[i]) if i in few else F.percentile_approx(value[i], shares, 10_000)
                          for i in numbers]).first()
    for i, row in zip(numbers, found):
        known = np.unique(np.array(row, float))
        cuts[i] = ((known[:-1] + known[1:]) / 2 if i in few else known)[:bins - 1]
    return cuts


def _encode(cuts: list[np.ndarray], nominal: dict[int, int], kind: type):
    """Rows as chunks: a matrix with a line of bins per feature, and the labels."""
    def chunk(part: int, first: int, x: list[np.ndarray], y: list[np.ndarray]) -> pa.RecordBatch:
        values, labels = np.concatenate(x), np.concatenate(y)
        lines = np.empty((len(cuts), len(labels)), np.uint8)
        for i, c in enumerate(cuts):
            lines[i] = values[:, i] if i in nominal else np.searchsorted(c, values[:, i])
        return pa.RecordBatch.from_pylist(
            [{"part": part, "first": first, "labels": labels.astype(kind).tobytes(), "bins": lines.tobytes()}], schema=_CHUNK)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, x, y = TaskContext.get().partitionId(), 0, [], []
        for batch in batches:
            if not len(batch):
                continue
            y.append(batch.column(0).to_numpy())
            x.append(batch.column(1).flatten().to_numpy().reshape(len(batch), -1))
            if sum(map(len, y)) >= CHUNK_ROWS:
                yield chunk(part, first, x, y)
                first, x, y = first + sum(map(len, y)), [], []
        if y:
            yield chunk(part, first, x, y)
    return encode


def alike(lines: np.ndarray, others: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray] | None:
    """One place of each kind of column and every column's kind, if most columns are copies."""
    ranges = lines.max(1, initial=0).astype(float) + 1
    values = None if others is None else np.unique(others, return_inverse=True)
    if ranges.prod() * (1 if values is None else len(values[0])) >= 2.0**62:
        return None
    code = np.zeros(lines.shape[1], np.int64) if values is None else values[1].astype(np.int64)
    for line, many in zip(lines, ranges):
        code *= int(many)
        code += line
    _, first, kinds = np.unique(code, return_index=True, return_inverse=True)
    return (first, kinds) if 2 * len(first) <= len(code) else None


class _Chunk:
    """Rows of a task. Rows with the same bins and label always go the same way, so they are counted together."""

    def __init__(self, row: dict, target: Target):
        self.labels = np.frombuffer(row["labels"], target.kind)
        places = np.arange(len(self.labels), dtype=np.uint64) + np.uint64((row["part"] << 36) + row["first"])
        self.places, lines = scatter(places), np.frombuffer(row["bins"], np.uint8).reshape(-1, len(self.labels))
        found = alike(lines, self.labels)
        self.kinds = None
        if found:
            first, self.kinds = found
            lines, self.labels = np.ascontiguousarray(lines[:, first]), self.labels[first]
        self.flat = lines.ravel()

    def drawn(self, tree: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows that a tree draws, and how often."""
        draws = _draws(self.places, tree, seed)
        if self.kinds is not None:
            draws = np.bincount(self.kinds, draws, len(self.labels))
        row = np.flatnonzero(draws)
        return row, draws.take(row)


# ---------------------------------------------------------------- levels

def _draws(places: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree draws each row, from hashes of the rows' places."""
    mixed = places ^ scatter(np.array([(seed << 20) + tree + 1], np.int64).astype(np.uint64))
    mixed *= np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xC4CEB9FE1A85EC53)
    return _DRAWS[(mixed >> np.uint64(48)).astype(np.int64)]


def _way(tree: Tree) -> np.ndarray:
    """The next node for every node and bin; nodes without a split lead to themselves."""
    ended = tree.feature < 0
    way = tree.child[:, None] + tree.right
    way[ended] = np.flatnonzero(ended)[:, None]
    return way.ravel()


def _depth(tree: Tree) -> int:
    """The steps from the first node to the last leaf."""
    depth, nodes = -1, np.zeros(1, np.int64)
    while len(nodes):
        nodes = tree.child[nodes[tree.feature[nodes] >= 0]]
        nodes, depth = np.concatenate([nodes, nodes + 1]), depth + 1
    return depth


def _down(way: np.ndarray, line: np.ndarray, flat: np.ndarray, row: np.ndarray, depth: int) -> np.ndarray:
    """The node that each row reaches in ``depth`` steps; ``line`` says where the bins of a node's feature start."""
    if not depth:
        return np.zeros(len(row), np.int64)
    node, bins = way.take(flat.take(row + line[0])), len(way) // len(line)
    for _ in range(depth - 1):
        at = line.take(node)
        at += row
        node *= bins
        node += flat.take(at)
        node = way.take(node)
    return node


def _slots(tree: Tree) -> np.ndarray:
    """Every node's place among the open ones, or -1."""
    slot = np.full(len(tree.feature), -1)
    slot[tree.open] = np.arange(len(tree.open))
    return slot


def _counted(tree: Tree, chunk: _Chunk, row: np.ndarray, drawn: np.ndarray, at: np.ndarray, target: Target) -> np.ndarray:
    """Statistics by considered feature, statistic, open node and bin, of rows at the open nodes ``at``."""
    bins, nodes, y = tree.right.shape[1], len(tree.open), chunk.labels.take(row)
    out = np.empty((tree.chosen.shape[1], target.stats, nodes, bins))
    cell = (at + y.astype(np.int64) * nodes if target.weights else at) * bins
    moments = None if target.weights else (drawn, drawn * y, drawn * y * y)
    for j, lines in enumerate(tree.chosen.T * len(chunk.labels)):
        cells = lines.take(at)
        cells += row
        cells = chunk.flat.take(cells) + cell
        if moments is None:
            out[j] = np.bincount(cells, drawn, target.stats * nodes * bins).reshape(out[j].shape)
        else:
            out[j] = [np.bincount(cells, m, nodes * bins).reshape(nodes, bins) for m in moments]
    return out


def _counted_from_top(tree: Tree, number: int, depth: int, chunk: _Chunk, seed: int, target: Target) -> np.ndarray:
    """Send a chunk's rows down to the open nodes and count them there."""
    row, drawn = chunk.drawn(number, seed)
    at = _slots(tree).take(_down(_way(tree), np.maximum(tree.feature, 0) * len(chunk.labels), chunk.flat, row, depth))
    kept = np.flatnonzero(at >= 0)
    return _counted(tree, chunk, row.take(kept), drawn.take(kept), at.take(kept), target)


def _tasks(batches: Iterator[pa.RecordBatch], target: Target) -> Iterator[tuple[int, list[_Chunk]]]:
    """The tasks of a partition with their chunks, in an order that doesn't depend on how they arrived."""
    rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: (r["task"], r["part"], r["first"]))
    for task in sorted({r["task"] for r in rows}):
        yield task, [_Chunk(r, target) for r in rows if r["task"] == task]


def _count(trees, depth: int, groups: int, seed: int, target: Target):
    """Count a block's rows for the trees of its group."""
    kind = np.int32 if target.weights else np.float64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task, chunks in _tasks(batches, target):
            for number in range(task % groups, len(trees.value), groups):
                tree = trees.value[number]
                if len(tree.open):
                    counted = sum(_counted_from_top(tree, number, depth, c, seed, target) for c in chunks)
                    yield pa.RecordBatch.from_pylist([{"tree": number, "task": task, "counts": counted.astype(kind).tobytes()}], schema=_COUNTS)
    return count


def _only(kept: np.ndarray, *arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """The chosen places of each array, without a copy if these are all."""
    if kept.all():
        return arrays
    at = np.flatnonzero(kept)
    return tuple(a.take(at) for a in arrays)


def _next_level(tree: Tree, chunk: _Chunk, row: np.ndarray, drawn: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows that reach an open node, after one step down from ``node``."""
    row, drawn, node = _only((tree.feature >= 0).take(node), row, drawn, node)
    at = (tree.feature * len(chunk.labels)).take(node)
    at += row
    bins = chunk.flat.take(at)
    node = tree.child.take(node) + tree.right.ravel().take(node * tree.right.shape[1] + bins)
    return _only((_slots(tree) >= 0).take(node), row, drawn, node)


def _grow_whole(trees: int, groups: int, seed: int, target: Target, size: int, few: int, max_depth: int, bins: int, least: int,
                nominal: dict[int, int]):
    """Grow the trees of a group from all rows; one row per tree and level with the splits."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task, chunks in _tasks(batches, target):
            for number in range(task % groups, trees, groups):
                tree = Tree(bins)
                nodes = _Nodes(tree, target, nominal)
                rows = [(*c.drawn(number, seed),) for c in chunks]
                rows = [(row, drawn, np.zeros(len(row), np.int64)) for row, drawn in rows]
                for depth in range(max(1, max_depth)):
                    _choose(tree, number, depth, size, few, seed)
                    slot = _slots(tree)
                    counts = sum(_counted(tree, c, row, drawn, slot.take(node), target) for c, (row, drawn, node) in zip(chunks, rows))
                    found = {k: v.tobytes() for k, v in best_splits(counts, tree.chosen, set(nominal), target, least).items()}
                    yield pa.RecordBatch.from_pylist([{"tree": number, "depth": depth, **found}], schema=_SPLITS)
                    nodes.add(found, depth, max_depth, least)
                    if not len(tree.open):
                        break
                    rows = [_next_level(tree, c, *r) for c, r in zip(chunks, rows)]
    return grow


def best_splits(counts: np.ndarray, chosen: np.ndarray, nominal: set[int], target: Target, least: int) -> dict[str, np.ndarray]:
    """The best split of every node: gain (0: none), feature, bins on the right, and both sides' statistics."""
    _, stats, nodes, bins = counts.shape
    whole = counts[0].sum(-1)
    best = {"gain": np.zeros(nodes), "feature": np.full(nodes, -1), "right": np.zeros((nodes, bins), np.uint8),
            "left_stats": np.zeros((stats, nodes)), "whole": whole}
    loss, weight = target.loss(whole), np.maximum(target.weight(whole), 1e-300)
    for j, c in enumerate(counts):
        order = np.broadcast_to(np.arange(bins), (nodes, bins))
        named = np.flatnonzero(np.isin(chosen[:, j], list(nominal)))
        if len(named):
            some = c[:, named]
            place = np.where(target.rows(some) == 0, np.inf, target.order(some))  # categories that the node lacks come last
            order = order.copy()
            order[named] = place.argsort(-1, kind="stable")
            c = c.copy()
            c[:, named] = np.take_along_axis(some, order[named][None], -1)
        left = c.cumsum(-1)
        rest = whole[:, :, None] - left
        gain = (loss[:, None] - target.loss(left) - target.loss(rest)) / weight[:, None]
        gain[(target.rows(left) < least) | (target.rows(rest) < least)] = 0
        cut = gain.argmax(-1)
        found = np.take_along_axis(gain, cut[:, None], -1)[:, 0]
        better = np.flatnonzero(found > np.maximum(best["gain"], 1e-12 * loss / weight))
        best["gain"][better], best["feature"][better] = found[better], chosen[better, j]
        sides = np.empty((nodes, bins), np.uint8)
        np.put_along_axis(sides, order, (np.arange(bins) > cut[:, None]).astype(np.uint8), -1)
        best["right"][better] = sides[better]
        best["left_stats"][:, better] = np.take_along_axis(left, cut[None, :, None], -1)[:, better, 0]
    return best


def _split(trees, nominal: set[int], target: Target, least: int):
    """Add up a tree's counts and split its open nodes."""
    kind = np.int32 if target.weights else np.float64

    def split(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("task")
        tree = trees.value[rows["tree"][0].as_py()]
        shape = (tree.chosen.shape[1], target.stats, len(tree.open), tree.right.shape[1])
        counts = sum(np.frombuffer(c.as_buffer(), kind).astype(np.float64) for c in rows["counts"]).reshape(shape)
        best = best_splits(counts, tree.chosen, nominal, target, least)
        return pa.table({"tree": rows["tree"][:1], **{k: pa.array([v.tobytes()], pa.binary()) for k, v in best.items()}})
    return split


def _choose(tree: Tree, number: int, depth: int, size: int, few: int, seed: int) -> None:
    """Random features for the open nodes to consider."""
    order = np.random.default_rng([seed & (2**63 - 1), number, depth]).random((len(tree.open), size))
    tree.chosen = np.sort(order.argsort(-1)[:, :few], axis=-1)


def grow(prepared: DataFrame, label: str, features: str, target: Target, num_trees: int, max_depth: int, bins: int,
         least: int, seed: int, cuts: list[np.ndarray] | None = None) -> Forest:
    """Grow the trees of a forest on rows with a label and a vector column.

    ``cuts`` are those of an earlier forest on the same rows, one array per feature; without them they are found here.
    """
    spark, nominal = prepared.sparkSession, categories(prepared, features)
    vectors = prepared.select(quoted(label).cast("double").alias("y"), vector_to_array(features).alias("x"))
    rows, size = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    cuts = thresholds(vectors, size, nominal, bins) if cuts is None else cuts
    few = size if num_trees == 1 else math.ceil(math.sqrt(size) if target.weights else size / 3)
    whole = fits_whole(rows, size)
    blocks = 1 if whole else max(1, math.ceil(rows / BLOCK_ROWS))
    tasks = max(1, min(TASKS, num_trees, math.ceil(rows * num_trees / TASK_WORK)))
    groups = math.ceil(tasks / blocks)
    chunks = (vectors.mapInArrow(_encode(cuts, nominal, target.kind), "part int, first long, labels binary, bins binary")
              .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
              .withColumn("task", (F.pmod(F.xxhash64("part", "first"), F.lit(blocks)) * groups + F.col("group")).cast("int"))
              .drop("group").repartitionById(blocks * groups, F.col("task")))
    trees = [Tree(bins) for _ in range(num_trees)]
    tables = [_Nodes(tree, target, nominal) for tree in trees]
    splits = "gain binary, feature binary, right binary, left_stats binary, whole binary"
    if whole:
        grown = chunks.mapInArrow(_grow_whole(num_trees, groups, seed, target, size, few, max_depth, bins, least, nominal),
                                  f"tree int, depth int, {splits}")
        # one row per tree and level, with its splits
        for r in sorted(grown.collect(), key=lambda r: r["depth"]):
            tables[r["tree"]].add(r, r["depth"], max_depth, least)
        return Forest(trees, tables, cuts, nominal, target, features)
    chunks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for depth in range(max(1, max_depth)):
            for number, tree in enumerate(trees):
                _choose(tree, number, depth, size, few, seed)
            sent = spark.sparkContext.broadcast(trees)
            # one row per tree, with its splits
            found = (chunks.mapInArrow(_count(sent, depth, groups, seed, target), "tree int, task int, counts binary")
                     .repartition(tasks, "tree").groupBy("tree")
                     .applyInArrow(_split(sent, set(nominal), target, least), f"tree int, {splits}").collect())
            sent.destroy()
            for r in found:
                tables[r["tree"]].add(r, depth, max_depth, least)
            if not any(len(t.open) for t in trees):
                break
    finally:
        chunks.unpersist()
    return Forest(trees, tables, cuts, nominal, target, features)


def fits_whole(rows: int, size: int) -> bool:
    """Whether a task may have all binned rows."""
    return rows * (size + 1) <= WHOLE_BYTES


class Forest:
    """Grown trees: importances and predictions without a model, and the nodes to store as one."""

    def __init__(self, trees: list[Tree], tables: list[_Nodes], cuts: list[np.ndarray], nominal: dict[int, int],
                 target: Target, features: str):
        self.trees, self.tables, self.cuts, self.nominal = trees, tables, cuts, nominal
        self.target, self.features, self.size = target, features, len(cuts)

    def importances(self) -> list[float]:
        """The share of each feature in the loss that splits take away, averaged over the trees."""
        total = np.zeros(self.size)
        for tree, table in zip(self.trees, self.tables):
            split = np.flatnonzero(tree.feature >= 0)
            gains = np.bincount(tree.feature[split], table.gain[split] * self.target.weight(table.stats.T)[split], self.size)
            total += gains / gains.sum() if gains.sum() > 0 else 0
        return (total / total.sum() if total.sum() > 0 else total).tolist()

    def shapes(self) -> list[tuple[int, int]]:
        """Depth and number of nodes of each tree."""
        return [(_depth(t), len(t.feature)) for t in self.trees]

    def predict(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` with the columns that the model adds, tree by tree for many rows at once."""
        spark = rows.sparkSession
        leaves = [t.values() for t in self.tables]
        sent = spark.sparkContext.broadcast((self.trees, leaves, self.cuts, self.nominal))
        given = rows.select(*[quoted(c) for c in keep], vector_to_array(self.features).alias("__x"))
        schema = T.StructType([*given.schema.fields[:-1], T.StructField("__votes", T.ArrayType(T.DoubleType()))])
        voted = given.mapInArrow(_vote(sent), schema)
        if not self.target.weights:
            return voted.select(*[quoted(c) for c in keep], (F.col("__votes")[0] / len(self.trees)).alias("prediction"))
        chances = F.transform("__votes", lambda v: v / len(self.trees))
        return voted.select(
            *[quoted(c) for c in keep], array_to_vector("__votes").alias("rawPrediction"), array_to_vector(chances).alias("probability"),
            (F.array_position("__votes", F.array_max("__votes")) - 1).cast("double").alias("prediction"))


def _vote(sent):
    """Add up the leaves' values of all trees for each row."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, leaves, cuts, nominal = sent.value
        depths = [_depth(t) for t in trees]
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            values = batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(n, -1)
            lines = np.array([values[:, i].astype(np.uint8) if i in nominal else
                              np.searchsorted(c, values[:, i]).astype(np.uint8) for i, c in enumerate(cuts)])
            found = alike(lines)
            if found:
                lines = lines[:, found[0]]
            many = lines.shape[1]
            flat, votes, every = lines.ravel(), np.zeros((leaves[0].shape[1], many)), np.arange(many)
            for tree, depth, value in zip(trees, depths, leaves):
                node = _down(_way(tree), np.maximum(tree.feature, 0) * many, flat, every, depth)
                for line, of_class in zip(votes, value.T):
                    line += of_class.take(node)
            votes = votes.T[found[1]] if found else np.ascontiguousarray(votes.T)
            ends = pa.array(np.arange(n + 1) * votes.shape[1], pa.int32())
            column = pa.ListArray.from_arrays(ends, pa.array(votes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], [*batch.schema.names[:-1], "__votes"])
    return vote


class _Nodes:
    """The statistics of a tree's nodes and the gains of their splits, in the order in which the nodes were made."""

    def __init__(self, tree: Tree, target: Target, nominal: dict[int, int]):
        self.tree, self.target, self.nominal = tree, target, nominal
        self.stats, self.gain = np.zeros((0, target.stats)), np.full(1, -1.0)

    def add(self, row, depth: int, max_depth: int, least: int) -> None:
        """Apply a level's splits to the tree and open the children that may be split again."""
        tree, nodes = self.tree, len(self.tree.open)
        gain, feature = np.frombuffer(row["gain"]), np.frombuffer(row["feature"], np.int64)
        right = np.frombuffer(row["right"], np.uint8).reshape(nodes, -1)
        left, whole = (np.frombuffer(row[k]).reshape(-1, nodes) for k in ("left_stats", "whole"))
        if not len(self.stats):
            self.stats = whole[:, :1].T
        at = np.flatnonzero(feature >= 0) if depth < max_depth else np.zeros(0, np.int64)
        first, split = len(tree.feature) + 2 * np.arange(len(at)), tree.open[at]
        tree.feature[split], tree.child[split], tree.right[split], self.gain[split] = feature[at], first, right[at], gain[at]
        sides = np.stack([left[:, at], whole[:, at] - left[:, at]], -1).reshape(self.target.stats, -1)
        again = (self.target.rows(sides) >= 2 * least) & (self.target.loss(sides) > 0) & (depth + 1 < max_depth)
        tree.open = len(tree.feature) + np.flatnonzero(again)
        self.stats, self.gain = np.concatenate([self.stats, sides.T]), np.concatenate([self.gain, np.full(2 * len(at), -1.0)])
        tree.feature = np.concatenate([tree.feature, np.full(2 * len(at), -1)])
        tree.child = np.concatenate([tree.child, np.zeros(2 * len(at), np.int64)])
        tree.right = np.concatenate([tree.right, np.zeros((2 * len(at), tree.right.shape[1]), np.uint8)])

    def values(self) -> np.ndarray:
        """What each node votes for: the chance of each class, or the mean."""
        if not self.target.weights:
            return self.stats[:, 1:2] / np.maximum(self.stats[:, :1], 1)
        kept = self.target.weigh(self.stats.T).T
        return kept / np.maximum(kept.sum(1, keepdims=True), 1e-300)

    def _rule(self, feature: int, right: np.ndarray, cuts: list[np.ndarray]) -> dict:
        if feature in self.nominal:
            known = self.nominal[feature]
            return {"featureIndex": feature, "numCategories": known,
                    "leftCategoriesOrThreshold": np.flatnonzero(right[:known] == 0).astype(float).tolist()}
        return {"featureIndex": feature, "numCategories": -1,
                "leftCategoriesOrThreshold": [float(cuts[feature][np.count_nonzero(right == 0) - 1])]}

    def rows(self, number: int, cuts: list[np.ndarray]) -> list[dict]:
        tree, stats = self.tree, self.stats.T
        kept, rows = self.target.weigh(stats), self.target.rows(stats)
        impurity = self.target.loss(stats) / np.maximum(self.target.weight(stats), 1e-300)
        value = kept.argmax(0) if self.target.weights else stats[1] / np.maximum(stats[0], 1)
        out = []
        for i, feature in enumerate(tree.feature.tolist()):
            child = int(tree.child[i]) if feature >= 0 else -1
            split = self._rule(feature, tree.right[i], cuts) if feature >= 0 else {
                "featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
            out.append({"treeID": number, "nodeData": {
                "id": i, "prediction": float(value[i]), "impurity": float(impurity[i]), "impurityStats": kept[:, i].tolist(),
                "rawCount": int(rows[i]), "gain": float(self.gain[i]), "leftChild": child, "rightChild": child + 1 if child >= 0 else -1,
                "split": split}})
        return out


# ---------------------------------------------------------------- models

NODES = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
         "rawCount: bigint, gain: double, leftChild: int, rightChild: int, split: struct<featureIndex: int, "
         "leftCategoriesOrThreshold: array<double>, numCategories: int>>")
_NODE = pa.struct([
    ("id", pa.int32()), ("prediction", pa.float64()), ("impurity", pa.float64()), ("impurityStats", pa.list_(pa.float64())),
    ("rawCount", pa.int64()), ("gain", pa.float64()), ("leftChild", pa.int32()), ("rightChild", pa.int32()),
    ("split", pa.struct([("featureIndex", pa.int32()), ("leftCategoriesOrThreshold", pa.list_(pa.float64())),
                         ("numCategories", pa.int32())]))])


def stored(spark: SparkSession, estimator, grown: Forest) -> str:
    """Store grown trees as MLlib stores a model with the estimator's settings; return the folder."""
    trees, size = [t.rows(i, grown.cuts) for i, t in enumerate(grown.tables)], grown.size
    classes = grown.target.stats if grown.target.weights else None
    kind = "classification" if classes else "regression"
    name = "Classification" if classes else "Regression"
    given = {p.name: v for p, v in estimator.extractParamMap().items()}
    forest_only = {"bootstrap", "featureSubsetStrategy", "numTrees", "subsamplingRate"}
    shape = {"numFeatures": size} | ({"numClasses": classes} if classes else {})

    def described(model: str, uid: str, values: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{kind}.{model}{name}Model", "timestamp": int(time.time() * 1000),
                           "sparkVersion": spark.version, "uid": uid, "paramMap": values, "defaultParamMap": {}, **shape, **more})

    folder = run_dir(spark, "forest")
    spark.createDataFrame([(described("RandomForest", estimator.uid, given, numTrees=len(trees)),)], "value string").coalesce(
        1).write.text(f"{folder}/metadata")
    own = {k: v for k, v in given.items() if k not in forest_only}
    spark.createDataFrame([(i, described("DecisionTree", f"{estimator.uid}_{i}", own), 1.0) for i in range(len(trees))],
                          "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{folder}/treesMetadata")
    nodes = [n for tree in trees for n in tree]
    table = pa.table({"treeID": pa.array([n["treeID"] for n in nodes], pa.int32()),
                      "nodeData": pa.array([n["nodeData"] for n in nodes], _NODE)})
    spark.createDataFrame(table, NODES).coalesce(1).write.parquet(f"{folder}/data")
    return folder
