import datetime
import math

import pytest
from pyspark.sql import functions as F

from prunewood.operators import validation

KEYS = ["epk_id", "report_dt"]
SCHEMA = "epk_id bigint, report_dt date, target int, x double, s string"
JAN = datetime.date(2023, 1, 31)
FEB = datetime.date(2023, 2, 28)


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_reasons_in_order_and_copies_count_once(spark):
    nan = math.nan
    df = rows(spark, [
        (1, JAN, 0, 1.0, "a"),
        (1, JAN, 0, 1.0, "a"),        # exact copy: counts once
        (2, JAN, 1, nan, None),
        (2, JAN, 1, nan, None),       # NaN equals NaN, null equals null
        (None, JAN, 0, 1.0, "a"),     # null key
        (3, None, 2, 1.0, "a"),      # null key wins over a bad label
        (4, JAN, 2, 1.0, "a"),        # bad label
        (5, JAN, None, 1.0, "a"),     # null label
        (6, JAN, 0, 1.0, "a"),
        (6, JAN, 2, 2.0, "a"),        # repeated key; the copy with label 2 is bad_label
        (7, FEB, 1, 1.0, "Mass"),
        (7, FEB, 1, 1.0, " mass"),    # restated value: repeated key, strings kept as stored
    ])
    tagged = {(r.epk_id, r.target, r.s): r.reason for r in validation.with_reason(df, KEYS, "target").collect()}
    assert tagged[(1, 0, "a")] is None
    assert tagged[(2, 1, None)] is None
    assert tagged[(None, 0, "a")] == "null_key"
    assert tagged[(3, 2, "a")] == "null_key"
    assert tagged[(4, 2, "a")] == "bad_label"
    assert tagged[(5, None, "a")] == "bad_label"
    assert tagged[(6, 0, "a")] == "repeated_key"
    assert tagged[(6, 2, "a")] == "bad_label"
    assert tagged[(7, 1, "Mass")] == "repeated_key"
    assert tagged[(7, 1, " mass")] == "repeated_key"
    assert len(tagged) == 10


def test_summary_adds_up_to_stored_rows(spark):
    df = rows(spark, [(1, JAN, 0, 1.0, "a")] * 3 + [(2, JAN, 1, 2.0, "b"), (None, JAN, 1, 2.0, "b")])
    summary = {r.reason: r.rows for r in validation.quarantine_summary(df, KEYS, "target").collect()}
    assert summary == {"clean": 2, "null_key": 1, "exact_copy": 2}
    assert sum(summary.values()) == df.count()


def test_clean_keys_are_unique(spark, sf001):
    df = spark.read.parquet(f"{sf001}/feature_snapshots.parquet")
    clean = validation.clean_rows(df, KEYS, "target")
    assert clean.count() == clean.select(*KEYS).distinct().count()
    assert clean.filter(~F.col("target").isin(0, 1)).count() == 0


def test_clean_rows_take_one_shuffle_and_equal_those_without_reason(spark):
    df = rows(spark, [
        (1, JAN, 0, -0.0, "a"), (1, JAN, 0, 0.0, "a"), (2, JAN, 1, math.nan, None), (2, JAN, 1, math.nan, None),
        (None, JAN, 0, 1.0, "a"), (4, JAN, 2, 1.0, "a"), (5, JAN, None, 1.0, "a"), (6, JAN, 0, 1.0, "a"), (6, JAN, 2, 2.0, "a"),
        (7, FEB, 1, None, "a"), (7, FEB, 1, 1.0, None), (8, FEB, 1, None, "a")])
    clean = validation.clean_rows(df, KEYS, "target")
    assert clean._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    tagged = validation.with_reason(df, KEYS, "target").filter("reason is null").drop("reason")
    assert clean.dtypes == df.dtypes
    assert sorted(map(str, clean.collect())) == sorted(map(str, tagged.collect()))
    assert {r.epk_id for r in clean.collect()} == {1, 2, 8}


def test_single_class_fails(spark, tmp_path):
    df = rows(spark, [(1, JAN, 0, 1.0, "a"), (2, JAN, 0, 1.0, "a")])
    with pytest.raises(ValueError, match="only class"):
        validation.validate_to_tables(df, KEYS, "target", str(tmp_path / "v"))


def test_no_clean_row_fails(spark, tmp_path):
    df = rows(spark, [(None, JAN, 0, 1.0, "a"), (2, JAN, 5, 1.0, "a")])
    with pytest.raises(ValueError, match="no clean row"):
        validation.validate_to_tables(df, KEYS, "target", str(tmp_path / "v"))


def test_rows_that_differ_only_in_which_value_is_missing_are_no_copies(spark):
    df = spark.createDataFrame([(1, JAN, 0, None, 5.0), (1, JAN, 0, 5.0, None), (2, JAN, 1, None, -0.0), (2, JAN, 1, None, 0.0)],
                               "epk_id bigint, report_dt date, target int, x double, y double")
    assert [tuple(r) for r in validation.clean_rows(df, KEYS, "target").collect()] == [(2, JAN, 1, None, 0.0)]


def test_clean_keys_and_labels_need_no_sort_and_no_other_column(spark):
    df = rows(spark, [(1, JAN, 0, 1.0, "a"), (2, JAN, 1, 2.0, "b")])
    keys = validation.clean_rows(df, KEYS, "target", [])
    assert keys.columns == [*KEYS, "target"]
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "min(x" not in plan and "min(s" not in plan
    assert keys.count() == 2
