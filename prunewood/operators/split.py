"""Repeatable splits: stratified tiles, the holdout, stratified folds and exact subsamples.

Every split is driven by a seeded hash of the row key (``row_hash``), not by ``rand()``, so
recomputing a split after an executor loss or in another job gives the same rows, whatever
the partitioning.

Stratified tiles need each row's rank within its class. A window partitioned by the label
would sort each class in one task, so the rank is built in two levels instead: rows fall
into hash buckets, a small aggregate counts rows per class and bucket, and a running sum
over that table (at most ``2 * buckets`` rows, broadcast) gives each bucket's offset. A
``row_number`` within the bucket then completes the rank. Tiles follow ``ntile``: with
``q = N div n`` and ``r = N mod n`` the first ``r`` tiles hold ``q + 1`` rows. Most buckets lie
in one tile as a whole, so only the rows of the few others are shuffled and ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prunewood.functions import quoted, row_hash

DEFAULT_BUCKETS = 8192
SAMPLE_BUCKET_BITS = 16


def _bucketed(df: DataFrame, keys: Sequence[str], label: str, salt: str, buckets: int) -> DataFrame:
    """Add a row's hash ``__h`` and bucket ``__b``, and of these the ``__offset``, ``__n`` and ``__class_rows``."""
    h = row_hash(salt, keys)
    # a bucket that can't be null lets both sides of the join below read one shuffle of df
    hashed = df.withColumn("__h", h).withColumn("__b", F.coalesce(F.pmod(F.col("__h"), F.lit(buckets)), F.lit(0)))
    per_bucket = hashed.groupBy(quoted(label), "__b").agg(F.count(F.lit(1)).alias("__n"))
    by_class = Window.partitionBy(quoted(label))
    running = by_class.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        quoted(label),
        "__b",
        "__n",
        F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"),
        F.sum("__n").over(by_class).alias("__class_rows"),
    )
    # offsets has one row per class and bucket: at most 2 * buckets rows for a 0/1 label.
    return hashed.join(F.broadcast(offsets), on=[label, "__b"], how="inner")


def _rank(keys: Sequence[str], label: str) -> Column:
    """A row's 0-based rank in its class, from its bucket's offset and its place in the bucket."""
    within = Window.partitionBy(quoted(label), "__b").orderBy("__h", *[quoted(k) for k in keys])
    return F.col("__offset") + F.row_number().over(within) - 1


def class_rank(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    salt: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``__rank`` (0-based shuffled rank within the class) and ``__class_rows``."""
    return _bucketed(df, keys, label, salt, buckets).select(
        *[quoted(c) for c in df.columns], _rank(keys, label).alias("__rank"), "__class_rows")


def tile_of_rank(rank: Column, class_rows: str, n: int) -> Column:
    """The ``ntile(n)`` tile (1-based) of a 0-based rank in a class of ``class_rows`` rows."""
    i = rank
    q = F.floor(F.col(class_rows) / n)
    r = F.col(class_rows) % n
    big = r * (q + 1)
    return F.when(i < big, F.floor(i / (q + 1)) + 1).otherwise(
        r + F.floor(F.try_divide(i - big, q)) + 1
    ).cast("int")


def _end_tiles(n: int) -> tuple[Column, Column]:
    """The tiles of a bucket's first and last row."""
    first = F.col("__offset")
    return tile_of_rank(first, "__class_rows", n), tile_of_rank(first + F.col("__n") - 1, "__class_rows", n)


def _cut_rows(rows: DataFrame, n: int) -> DataFrame:
    """The rows of buckets that lie in more than one tile."""
    first, last = _end_tiles(n)
    return rows.filter(first != last)


def with_tiles(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    n: int = 5,
    seed: int = 42,
    column: str = "tile",
    salt: str = "tiles",
) -> DataFrame:
    """Add a stratified tile ``1..n`` to each row of ``df``, keeping all its columns.

    Within a class of ``N`` rows, tile ``t`` holds ``N div n`` rows plus one if
    ``t <= N mod n``. Which rows share a tile is a seeded shuffle of the keys.
    """
    if n < 1:
        raise ValueError("need at least one tile")
    rows = _bucketed(df, keys, label, f"{salt}:{seed}", DEFAULT_BUCKETS)
    columns = [quoted(c) for c in df.columns]
    first, last = _end_tiles(n)
    whole = rows.filter(first == last).select(*columns, first.alias(column))
    cut = _cut_rows(rows, n).withColumn("__rank", _rank(keys, label))
    return whole.unionByName(cut.select(*columns, tile_of_rank(F.col("__rank"), "__class_rows", n).alias(column)))


def stratified_tiles(df, keys, label, n: int = 5, seed: int = 42) -> DataFrame:
    """Key, label and tile of every row: the assignment behind the holdout split."""
    return with_tiles(df.select(*[quoted(c) for c in [*keys, label]]), keys, label, n, seed)


def stratified_kfold(df, keys, label, folds: int = 5, seed: int = 42) -> DataFrame:
    """Key, label and fold ``0..folds-1``; salted apart from the holdout tiles."""
    tiled = with_tiles(df.select(*[quoted(c) for c in [*keys, label]]), keys, label, folds, seed,
                       column="fold", salt="folds")
    return tiled.withColumn("fold", (F.col("fold") - 1).cast("int"))


def with_folds(df, keys, label, folds: int = 5, seed: int = 42) -> DataFrame:
    """All columns of ``df`` plus the stratified ``fold`` of ``stratified_kfold``."""
    tiled = with_tiles(df, keys, label, folds, seed, column="fold", salt="folds")
    return tiled.withColumn("fold", (F.col("fold") - 1).cast("int"))


def holdout_split(df, keys, label, seed: int = 42, tiles: int = 5, test_tile: int = 1) -> DataFrame:
    """All columns plus ``set``: ``test`` for tile ``test_tile`` of the stratified tiles.

    The split is by row, so one client can be in train on one date and in test on
    another.
    """
    tiled = with_tiles(df, keys, label, tiles, seed)
    return tiled.withColumn(
        "set", F.when(F.col("tile") == test_tile, F.lit("test")).otherwise(F.lit("train"))
    ).drop("tile")


def train_test(df, keys, label, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The train and test rows of ``holdout_split``, without the ``set`` column."""
    split = holdout_split(df, keys, label, seed)
    train = split.filter(F.col("set") == "train").drop("set")
    test = split.filter(F.col("set") == "test").drop("set")
    return train, test


def split_overlap(train: DataFrame, test: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``overlap``, the number of (train, test) row pairs sharing a key."""
    ks = [quoted(k) for k in keys]
    pairs = train.select(*ks).join(test.select(*ks), on=list(keys), how="inner")
    return pairs.agg(F.count(F.lit(1)).cast("bigint").alias("overlap"))


def check_no_overlap(train: DataFrame, test: DataFrame, keys: Sequence[str]) -> None:
    """Stop the run when train and test share a key."""
    overlap = split_overlap(train, test, keys).first()[0]
    if overlap:
        raise ValueError(f"train and test share {overlap} key pair(s)")


def tile_counts(tiles: DataFrame, label: str, tile: str = "tile") -> DataFrame:
    """Rows per class and tile, ordered by class then tile."""
    return (
        tiles.groupBy(quoted(label), quoted(tile))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .orderBy(quoted(label), quoted(tile))
    )


def subsample(df: DataFrame, keys: Sequence[str], n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows, uniformly without replacement, repeatable for the seed.

    The rows with the ``n`` smallest seeded key hashes are kept. Their threshold is found
    without sorting the table: the hash's top bits define ordered buckets, one aggregate
    counts rows per bucket (at most ``2**16`` rows reach the driver), every bucket below the
    boundary bucket is kept whole, and only the boundary bucket is ranked. Fewer than ``n``
    rows is an error.
    """
    if n < 0:
        raise ValueError("sample size must be non-negative")
    h = row_hash(f"sample:{seed}", keys)
    hashed = df.withColumn("__h", h).withColumn(
        "__b", F.shiftright(F.col("__h"), 64 - SAMPLE_BUCKET_BITS))
    counts = sorted(
        (int(r[0]), int(r[1]))
        for r in hashed.groupBy("__b").agg(F.count(F.lit(1))).collect()
    )
    total = sum(c for _, c in counts)
    if total < n:
        raise ValueError(f"cannot sample {n} rows from {total}")
    taken = 0
    boundary = None
    for b, c in counts:
        if taken + c >= n:
            boundary, need = b, n - taken
            break
        taken += c
    if boundary is None or n == 0:
        return df.limit(0)
    below = hashed.filter(F.col("__b") < boundary)
    edge = hashed.filter(F.col("__b") == boundary)
    order = Window.partitionBy("__b").orderBy("__h", *[quoted(k) for k in keys])
    edge = edge.withColumn("__r", F.row_number().over(order)).filter(F.col("__r") <= need).drop("__r")
    return below.unionByName(edge).drop("__h", "__b")


def at_most(df: DataFrame, keys: Sequence[str], n: int, rows: int, seed: int = 42) -> DataFrame:
    """``df``, whose row count is ``rows``, or its exact uniform subsample if it has over ``n`` rows."""
    return df if rows <= n else subsample(df, keys, n, seed)


def sample_folds(df, keys, label, n: int, folds: int = 5, seed: int = 42) -> DataFrame:
    """Key, label and fold of one uniform sample of ``n`` rows cut into stratified folds."""
    sample = subsample(df.select(*[quoted(c) for c in [*keys, label]]), keys, n, seed)
    return stratified_kfold(sample, keys, label, folds, seed)


CLIENT_BUCKETS = 256


def client_tiles(df: DataFrame, keys: Sequence[str], client: str, label: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Keys, label and ``tile`` of every row, all rows of a client in one tile, both classes balanced.

    Clients are counted by their rows of each class. Of clients with the same counts, every ``n``
    go to different tiles, so only the last few of each kind can upset the balance. These are
    dealt ``n`` at a time, sorted by their rows of class 1, each time the one with most rows of
    class 0 to the tile that has fewest. In either class, two tiles then differ by no more rows than one client has.
    The driver sees one row per kind of client.
    """
    rows = df.select(*[quoted(c) for c in [*keys, label]])
    clients = rows.groupBy(quoted(client)).agg(F.count_if(quoted(label) == 0).alias("__n0"),
                                               F.count_if(quoted(label) == 1).alias("__n1"))
    kinds = clients.groupBy("__n0", "__n1").count().collect()
    last = sorted(((k["__n1"], k["__n0"], i, k["count"] // n * n) for k in kinds for i in range(k["count"] % n)), reverse=True)
    zeros, dealt = [0] * n, []
    for start in range(0, len(last), n):
        tiles = sorted(range(n), key=lambda t: (zeros[t], t))
        for tile, (n1, n0, i, before) in zip(tiles, sorted(last[start:start + n], key=lambda c: -c[1])):
            zeros[tile] += n0
            dealt.append((n0, n1, before + i, tile + 1))
    placed = df.sparkSession.createDataFrame(dealt, "__n0 bigint, __n1 bigint, __rank bigint, __tile int")
    kind = clients.withColumn("__kind", F.concat_ws(":", "__n0", "__n1"))
    ranked = class_rank(kind, [client], "__kind", f"clients:{seed}", CLIENT_BUCKETS).drop("__class_rows", "__kind")
    tile = F.coalesce(F.col("__tile"), (F.col("__rank") % n + 1).cast("int")).alias("tile")
    tiles = ranked.join(placed, ["__n0", "__n1", "__rank"], "left").select(quoted(client), tile)
    return rows.join(tiles, client).select(*[quoted(c) for c in [*keys, label]], "tile")
