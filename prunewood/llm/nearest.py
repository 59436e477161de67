"""Exact top-k inner-product search by a Voronoi join.

Pivots divide the space into cells. Vectors join the cell of their nearest pivot, and each cell
is summed up by its radius and by how many vectors lie within each of a few rings. From these
summaries alone every query gets a lower bound of its k-th best score and an upper bound of what
a vector can score at a given distance from its pivot. Neighbouring cells share a group of queries,
and a vector is copied to a group only if it may beat the bounds there; the scores are then computed
block against block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prunewood.llm.tables import saved

PIVOTS = 64
QUERY_BLOCK = 4096
DATA_BLOCK = 4096
SCORED_AT_ONCE = 512  # queries of a block whose scores are in memory together


def usable_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """(vec_id, cells) with cells = floor(scale * x); vectors with null, NaN or infinite parts go."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.filter(F.col("embedding").isNotNull() & ~bad)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
                    .alias("cells")))


def _matrix(cells: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; missing trailing parts count as zero."""
    out = np.zeros((len(cells), width))
    for row, values in zip(out, cells):
        row[:len(values)] = values
    return out


def _rings(distance: np.ndarray) -> np.ndarray:
    """Rings around a pivot that widen with the distance: ring r ends at 2**(r / 4) - 1."""
    return np.ceil(4 * np.log2(distance + 1) + 1e-9).astype(np.int32)


def _scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floats carry them while all sums stay below 2**53."""
    if np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * queries.shape[1] < 2 ** 53:
        return (queries @ data.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in data]
    limit = 2 ** 63 - 1
    return np.array([[max(-limit, min(limit, sum(int(a) * b for a, b in zip(q, row)))) for row in whole]
                     for q in queries], np.int64)


def group_cells(pivots: np.ndarray, queries: dict[int, int], size: int) -> dict[int, int]:
    """A group for each cell with queries: neighbours share one that holds up to ``size`` queries.

    A cell with more queries than that has a group of its own.
    """
    left, group_of, group, held = set(queries), {}, 0, 0
    cell = min(left, default=None)
    while left:
        cell = min(left, key=lambda c: (((pivots[c] - pivots[cell]) ** 2).sum(), c))
        left.remove(cell)
        if held and held + queries[cell] > size:
            group, held = group + 1, 0
        group_of[cell] = group
        held += queries[cell]
    return group_of


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The k vectors with the highest inner product for every query vector, itself left out.

    ``vectors`` has vec_id and embedding; other columns are ignored. ``is_query`` is a SQL
    condition on vec_id. Parts are scaled and rounded down first, so scores are whole numbers;
    ties go to the smaller vec_id. Vectors that are null or hold a null, NaN or infinite part
    take no part, shorter vectors count as padded with zeros, and scores beyond 64 bits stop at
    the limit. With fewer than k other vectors a query gets them all; without vectors there are
    no rows. ``PIVOTS`` bounds the pivots and so the summaries that the driver holds.
    """
    cells = saved(usable_vectors(vectors, scale), "vectors")
    spark = cells.sparkSession
    width = cells.agg(F.max(F.size("cells"))).first()[0] or 0
    chosen = cells.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("cells").toPandas()
    schema = "query_id long, rank int, vec_id long, score long"
    if chosen.empty:
        return spark.createDataFrame([], schema)
    pivots = np.unique(_matrix(chosen["cells"], width), axis=0)
    squares = (pivots ** 2).sum(1)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["cells"], width)
            cell = (squares - 2 * x @ pivots.T).argmin(1)
            distance = np.sqrt(((x - pivots[cell]) ** 2).sum(1))
            yield batch.assign(cell=cell, distance=distance, ring=_rings(distance))

    placed = saved(cells.mapInPandas(assign, "vec_id long, cells array<double>, cell int, distance double, ring int"),
                   "vectors-by-cell")
    rings = placed.groupBy("cell", "ring").agg(F.count("*").alias("n"), F.max("distance").alias("far")).toPandas()
    rings = rings.sort_values(["cell", "ring"])
    rings["within"] = rings.groupby("cell")["n"].cumsum()
    enough = rings[rings["within"] > k]  # one more than k, as the query itself may be among them
    radius = rings.groupby("cell")["far"].max().reindex(range(len(pivots)), fill_value=-1).to_numpy()
    sizes = rings.groupby("cell")["n"].sum().reindex(range(len(pivots)), fill_value=0).to_numpy()

    def needs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each cell of queries: from which distance on another cell's vectors may matter."""
        for batch in batches:
            q = _matrix(batch["cells"], width)
            length = np.sqrt((q ** 2).sum(1))[:, None]
            middle = q @ pivots.T
            slack = 1 + 1e-9 * (np.abs(middle).max(initial=0) + length.max(initial=0) * radius.max())
            if len(enough):
                bound = (middle[:, enough["cell"]] - length * enough["far"].to_numpy()).max(1)[:, None] - slack
            else:
                bound = np.full((len(q), 1), -np.inf)
            with np.errstate(divide="ignore", invalid="ignore"):
                least = np.where(length > 0, (bound - middle) / length, np.where(bound <= middle, -np.inf, np.inf))
            query, cell = np.nonzero((least <= radius) & (sizes > 0))
            yield pd.DataFrame({"query_cell": batch["cell"].to_numpy()[query], "cell": cell,
                                "from_distance": least[query, cell]}).groupby(
                ["query_cell", "cell"], as_index=False).min()

    queries = placed.filter(is_query)
    wanted = (queries.mapInPandas(needs, "query_cell int, cell int, from_distance double")
              .groupBy("query_cell", "cell").agg(F.min("from_distance").alias("from_distance"))).toPandas()
    if wanted.empty:
        return spark.createDataFrame([], schema)
    counts = {r["cell"]: r["n"] for r in queries.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    group_of = group_cells(pivots, counts, QUERY_BLOCK)
    wanted["group"] = wanted["query_cell"].map(group_of)
    wanted = wanted.groupby(["group", "cell"], as_index=False)["from_distance"].min()
    asking = pd.DataFrame({"query_cell": list(group_of), "group": list(group_of.values()), "n": [counts[c] for c in group_of]})
    asking["query_blocks"] = -(-asking.groupby("group")["n"].transform("sum") // QUERY_BLOCK)
    reached = wanted.groupby("group")["cell"].agg(lambda c: sizes[c].sum())
    asking["data_blocks"] = -(-asking["group"].map(reached) // DATA_BLOCK)
    wanted = wanted.merge(asking[["group", "query_blocks", "data_blocks"]].drop_duplicates(), "inner", "group")
    links = F.broadcast(spark.createDataFrame(wanted))  # at most PIVOTS squared rows
    groups = F.broadcast(spark.createDataFrame(asking.drop(columns="n")))  # at most PIVOTS rows

    place = F.xxhash64("vec_id")
    data = (placed.join(links, "cell").filter("distance >= from_distance")
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), (F.col("query_blocks") - 1).cast("int"))))
            .select("group", "query_block", F.pmod(place, "data_blocks").cast("int").alias("data_block"), "vec_id", "cells"))
    asked = (queries.join(groups, F.col("cell") == F.col("query_cell"))
             .withColumn("data_block", F.explode(F.sequence(F.lit(0), (F.col("data_blocks") - 1).cast("int"))))
             .select("group", F.pmod(place, "query_blocks").cast("int").alias("query_block"), "data_block",
                     F.col("vec_id").alias("query_id"), F.col("cells").alias("query_cells")))

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            right = right.sort_values("vec_id", kind="stable")
            ids, stored = right["vec_id"].to_numpy(), _matrix(right["cells"], width)
            for start in range(0, len(left), SCORED_AT_ONCE):
                part = left.iloc[start:start + SCORED_AT_ONCE]
                for query, scores in zip(part["query_id"], _scores(_matrix(part["query_cells"], width), stored)):
                    other = np.flatnonzero(ids != query)
                    kept = scores[other]
                    if len(kept) > k:  # all that reach the k-th score, then the smaller ids
                        other = other[kept >= np.partition(kept, len(kept) - k)[len(kept) - k]]
                    best = other[np.argsort(-scores[other], kind="stable")[:k]]
                    rows += [(query, ids[b], scores[b]) for b in best]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["group", "query_block", "data_block"]
    found = asked.groupBy(keys).cogroup(data.groupBy(keys)).applyInPandas(
        solve, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
