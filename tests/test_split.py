import datetime

import pytest
from pyspark.sql import functions as F

from prunewood.operators import split, weights

KEYS = ["epk_id", "report_dt"]


def frame(spark, n0, n1):
    d = datetime.date(2023, 1, 31)
    data = [(i, d, 0) for i in range(n0)] + [(10_000 + i, d, 1) for i in range(n1)]
    return spark.createDataFrame(data, "epk_id bigint, report_dt date, target int")


def test_twelve_rows_give_tiles_3_3_2_2_2(spark):
    tiles = split.stratified_tiles(frame(spark, 12, 0), KEYS, "target")
    sizes = [r.rows for r in split.tile_counts(tiles, "target").collect()]
    assert sizes == [3, 3, 2, 2, 2]


@pytest.mark.parametrize("n0,n1", [(1, 7), (4, 9), (103, 57)])
def test_tile_sizes_follow_ntile(spark, n0, n1):
    tiles = split.stratified_tiles(frame(spark, n0, n1), KEYS, "target")
    got = {(r.target, r.tile): r.rows for r in split.tile_counts(tiles, "target").collect()}
    for label, n in ((0, n0), (1, n1)):
        for t in range(1, 6):
            expected = n // 5 + (1 if t <= n % 5 else 0)
            assert got.get((label, t), 0) == expected


def test_tiles_ignore_partitioning_and_differ_by_seed(spark):
    df = frame(spark, 300, 100)
    a = {(r.epk_id, r.tile) for r in split.stratified_tiles(df, KEYS, "target", seed=7).collect()}
    b = {(r.epk_id, r.tile) for r in split.stratified_tiles(df.repartition(13), KEYS, "target", seed=7).collect()}
    c = {(r.epk_id, r.tile) for r in split.stratified_tiles(df, KEYS, "target", seed=8).collect()}
    assert a == b
    assert a != c


def test_tiles_rank_only_the_rows_of_buckets_that_lie_in_two_tiles(spark):
    rows = spark.range(60_000).select(F.col("id").alias("epk_id"), F.current_date().alias("report_dt"), F.lit(0).alias("target")).cache()
    tiled = split.with_tiles(rows, KEYS, "target", 5, seed=4)
    ranked = split.class_rank(rows, KEYS, "target", "tiles:4")
    assert tiled.join(ranked, KEYS).filter(F.col("tile") != F.floor(F.col("__rank") / 12_000) + 1).count() == 0
    bucketed = split._bucketed(rows, KEYS, "target", "tiles:4", split.DEFAULT_BUCKETS)
    assert bucketed.count() == 60_000
    assert split._cut_rows(bucketed, 5).count() < 200


def test_holdout_is_disjoint_and_complete(spark):
    df = frame(spark, 53, 21)
    train, test = split.train_test(df, KEYS, "target", seed=3)
    assert split.split_overlap(train, test, KEYS).first().overlap == 0
    assert train.count() + test.count() == 74
    assert test.filter("target = 0").count() == 53 // 5 + 1
    assert test.filter("target = 1").count() == 21 // 5 + 1


def test_folds_hold_each_row_once_and_differ_from_tiles(spark):
    df = frame(spark, 40, 15)
    folds = split.stratified_kfold(df, KEYS, "target", 5, seed=1)
    assert folds.count() == 55
    assert sorted(r.fold for r in folds.select("fold").distinct().collect()) == [0, 1, 2, 3, 4]
    tiles = split.stratified_tiles(df, KEYS, "target", 5, seed=1)
    pairs = folds.join(tiles, KEYS).filter(F.col("fold") + 1 != F.col("tile")).count()
    assert pairs > 0


def test_subsample_is_exact_and_repeatable(spark):
    df = frame(spark, 700, 300)
    a = split.subsample(df, KEYS, 137, seed=5)
    b = split.subsample(df.repartition(7), KEYS, 137, seed=5)
    assert a.count() == 137
    assert {r.epk_id for r in a.collect()} == {r.epk_id for r in b.collect()}
    assert a.select(*KEYS).distinct().count() == 137
    with pytest.raises(ValueError):
        split.subsample(df, KEYS, 1001)


def test_subsample_is_roughly_uniform(spark):
    df = frame(spark, 2000, 0)
    hits = [r.epk_id for s in range(20) for r in split.subsample(df, KEYS, 200, seed=s).collect()]
    first_half = sum(1 for h in hits if h < 1000)
    assert 0.4 < first_half / len(hits) < 0.6


def test_class_weights_hand_case(spark):
    w = {r.target: r.weight for r in weights.class_weights(frame(spark, 8, 2), "target").collect()}
    assert w == pytest.approx({0: 0.625, 1: 2.5})


def test_weights_sum_to_half_per_class(spark):
    train = frame(spark, 37, 11)
    w = weights.weight_values(train, "target")
    weighted = weights.with_sample_weight(train, "target", w)
    sums = {r.target: r.s for r in weighted.groupBy("target").agg(F.sum("sample_weight").alias("s")).collect()}
    assert sums[0] == pytest.approx(24.0)
    assert sums[1] == pytest.approx(24.0)


def test_fold_weights_use_rows_outside_the_fold(spark):
    folds = split.stratified_kfold(frame(spark, 10, 5), KEYS, "target", 5)
    got = {(r.fold, r.target): (r.rows, r.weight) for r in weights.fold_class_weights(folds, "target").collect()}
    assert got[(0, 0)] == (8, pytest.approx(12 / 16))
    assert got[(0, 1)] == (4, pytest.approx(12 / 8))
