"""Mix sources to target weights without sorting the documents.

Every document has a place on a line by the hash of its id. For each source the words are
summed per bucket of that line; the bucket where the budget runs out is found from the sums,
only that bucket is divided again, and a document is taken when it lies before the threshold.
Sources that are to be repeated are taken whole as often as they fit, and the threshold decides
on the rest. Everything is a DataFrame aggregate over (id, source, size); no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prunewood.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 14


def word_count(text: Column) -> Column:
    """Number of words of a text; null and empty texts have none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code-point order and null last, the weights in turn.

    ``sources`` has one row per source, so the ordering window is as small as their number.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(values, (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Share the words of all sources by weight, none above ``max_repeats`` times its own size.

    ``sources`` has (source, source_size, weight). What a full source can't take goes to the
    others by weight. Sources are full in the order of cap / weight, so running sums in that
    order give the final level at once: a source is full if its cap lies below the level that
    the sources from it onwards would share.
    """
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    level = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    full = F.col("cap") <= F.col("level") * F.col("weight")
    shared = F.max(F.when(~full, F.col("level"))).over(everywhere)
    return (sources.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("level", level)
            .withColumn("target", F.when(full, F.col("cap")).otherwise(shared * F.col("weight")))
            .select("source", "source_size", "target"))


def _crossing(sums: DataFrame, bucket: str) -> DataFrame:
    """The bucket of each source in which the budget ``rest`` runs out, and the rest there."""
    line = Window.partitionBy("source").orderBy(bucket)
    return (sums.withColumn("before", F.sum("words").over(line) - F.col("words"))
            .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
            .withColumn("rest", F.col("rest") - F.col("before")))


def _places(docs: DataFrame) -> DataFrame:
    """``docs`` with each document's words and its place on the line, as the struct ``_at``."""
    place = F.xxhash64("doc_id")
    return docs.withColumn("_at", F.struct(
        word_count(F.col("text")).alias("size"), F.shiftrightunsigned(place, 64 - BUCKET_BITS).alias("coarse"),
        F.shiftrightunsigned(place, 64 - 2 * BUCKET_BITS).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1)).alias("fine")))


def _cuts(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """Where the budget of each source runs out: one row (_of, _cut) per source.

    ``sizes`` has source, size, coarse and fine, one row per document.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(cyclic_weights(totals, weights), max_repeats), "mix-targets")

    budget = targets.filter("source_size > 0").select(
        F.col("source").alias("of"), F.floor(F.col("target") / F.col("source_size")).alias("whole"),
        (F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size"))
        .alias("rest"))
    coarse = sizes.groupBy("source", "coarse").agg(F.sum("size").alias("words"))
    first = _crossing(coarse.join(budget, F.col("source").eqNullSafe(F.col("of"))), "coarse")
    first = saved(first.select("of", "whole", F.col("coarse").alias("cut"), "rest"), "mix-cuts")
    edge = sizes.join(first, F.col("source").eqNullSafe(F.col("of")) & (F.col("coarse") == F.col("cut")))
    fine = edge.groupBy("source", "whole", "cut", "rest", "fine").agg(F.sum("size").alias("words"))
    cuts = _crossing(fine, "fine").select(
        F.col("source").alias("of"), "whole", "cut", F.col("fine").alias("fine_cut"),
        (F.col("rest") / F.col("words")).alias("part"))
    return saved(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("_of"), F.struct("source_size", "target", "whole", "cut", "fine_cut", "part").alias("_cut")),
        "mix-cuts")


def _share() -> Column:
    """How often the mix takes a document, in whole and in part, from its ``_at`` and ``_cut``."""
    same = F.col("_at.coarse") == F.col("_cut.cut")
    ahead = (F.col("_at.coarse") < F.col("_cut.cut")) | (same & (F.col("_at.fine") < F.col("_cut.fine_cut")))
    at = same & (F.col("_at.fine") == F.col("_cut.fine_cut"))
    return F.col("_cut.whole") + F.when(ahead, 1.0).when(at, F.col("_cut.part")).otherwise(0.0)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0),
                max_repeats: float = 3.0) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``docs`` has doc_id, text and source; other columns are ignored. Returns doc_id, size,
    source_size, target and taken. Null and empty texts have size 0 and are taken 0 times; a null
    source is a source of its own; rows with equal ids share one place and one decision. The
    documents at the threshold itself, usually one per source, are taken in part, so a source's
    words differ from its target by fewer words than there are documents in that last bucket.
    The result depends on ids, sizes and sources only, so reruns agree.
    """
    sizes = saved(_places(docs.select("doc_id", "source", "text")).select("doc_id", "source", "_at"), "mix-sizes")
    cuts = _cuts(sizes.select("source", "_at.*"), weights, max_repeats)
    return sizes.join(cuts, F.col("source").eqNullSafe(F.col("_of"))).select(
        "doc_id", "_at.size", "_cut.source_size", "_cut.target",
        F.coalesce(F.round(F.col("_at.size") * _share()), F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0),
                    max_repeats: float = 3.0) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, with the columns of ``docs``.

    Every row carries its own number of copies, so ids may repeat or be null. Documents stay
    whole: of those taken in part, as many rows come once more as the part says, drawn by the
    row's number, so that many rows at one place don't all come or all go. Texts without words
    have no share in any budget and stay as they are.
    """
    sizes = saved(_places(docs.select("doc_id", "source", "text")).select("source", "_at.*"), "mix-sizes")
    cuts = _cuts(sizes, weights, max_repeats)
    drawn = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 30)) / F.lit(float(1 << 30))
    copies = F.when(F.col("_at.size") == 0, 1).otherwise(F.floor(_share() + F.col("_drawn"))).cast("int")
    return (_places(docs).withColumn("_drawn", drawn)
            .join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("_of")))
            .withColumn("_copies", copies).filter("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(docs.columns))
