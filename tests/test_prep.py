import datetime
import math

import pytest
from pyspark.sql import functions as F

from prunewood.operators import prep, schema


def test_frequency_index_and_ordinal_hand_case(spark):
    fit = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "x string")
    apply = spark.createDataFrame([("a",), ("b",), ("c",), ("z",), (None,)], "x string")
    freq = {r.value: r["index"] for r in prep.frequency_index(fit, apply, ["x"]).collect()}
    assert freq == {"a": 1, "b": 0, "c": 2, "z": 3, None: 3}
    codes = {r.value: r.code for r in prep.ordinal_codes(fit, apply, ["x"]).collect()}
    assert codes == {"a": 0, "b": 1, "c": 2, "z": -1, None: -2}


def test_ranks_of_many_values_come_from_a_distributed_sort(spark):
    values = [f"v{i:05d}" for i in range(3000) for _ in range(1 + i % 3)]
    df = spark.createDataFrame([(v, v[-1]) for v in values], "x string, y string").repartition(7)
    codes = {(r.column, r.value): r.code for r in prep.ordinal_codes(df, df, ["x", "y"]).collect()}
    freq = {(r.column, r.value): r["index"] for r in prep.frequency_index(df, df, ["x", "y"]).collect()}
    for name, column in (("x", values), ("y", [v[-1] for v in values])):
        distinct = sorted(set(column))
        assert [codes[name, v] for v in distinct] == list(range(len(distinct)))
        common = sorted(distinct, key=lambda v: (-column.count(v), v)) if name == "y" else sorted(
            distinct, key=lambda v: (-(1 + int(v[1:]) % 3), v))
        assert [freq[name, v] for v in common] == list(range(len(common)))
        assert codes[name, None] == -2 and freq[name, None] == len(distinct)


def test_too_many_string_values_stop_a_fit(spark):
    df = spark.createDataFrame([(str(i),) for i in range(50)], "s string")
    with pytest.raises(ValueError, match="s \\(about"):
        prep.require_labels(df, ["s"], limit=20)
    prep.require_labels(df, ["s"])


def test_frequency_index_matches_string_indexer(spark):
    fit = spark.createDataFrame([(v,) for v in "bbccaad"] + [(None,)], "x string")
    fitted = prep.fit_typed_prep(fit, ["x"])
    out = {r.x: r["x__index"] for r in fitted.model.transform(fit).collect()}
    listed = {r.value: r["index"] for r in prep.frequency_index(fit, fit, ["x"]).collect()}
    assert out == listed


def test_median_fills_hand_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (math.nan,)], "x double")
    assert prep.exact_medians(df, ["x"]) == {"x": 2.5}
    assert prep.approx_medians(df, ["x"]) == {"x": 2.0}
    fitted = prep.fit_typed_prep(df, ["x"])
    assert prep.typed_fill_values(fitted) == {"x": 2.0}
    filled = prep.impute_constant(df, ["x"]).collect()
    assert sorted(r.x for r in filled) == [0.0, 0.0, 1.0, 2.0, 3.0, 10.0]


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 5001])
def test_exact_median_narrowing_agrees_with_sorting(spark, n):
    values = [((i * 7919) % 1013) / 7.0 for i in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    s = sorted(values)
    expected = (s[(n - 1) // 2] + s[n // 2]) / 2
    assert prep.exact_medians(df, ["x"], collect_limit=50)["x"] == pytest.approx(expected, abs=0)


def test_exact_median_with_heavy_ties(spark):
    values = [5.0] * 4000 + [1.0] * 10 + [9.0] * 11
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert prep.exact_medians(df, ["x"], collect_limit=100)["x"] == 5.0


@pytest.mark.parametrize("values", [
    [0.0] * 3000 + [1.0] * 3000,
    [0.0] * 3000 + [float(i) for i in range(1, 3001)],
    [float(-i) for i in range(1, 3001)] + [0.0] * 3001,
])
def test_exact_median_at_the_edge_of_a_heavy_value(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    s = sorted(values)
    expected = (s[(len(s) - 1) // 2] + s[len(s) // 2]) / 2
    assert prep.exact_medians(df, ["x"], collect_limit=100)["x"] == expected


def test_all_missing_column_fills_with_zero(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    assert prep.exact_medians(df, ["x", "y"]) == {"x": 0.0, "y": 1.5}
    fitted = prep.fit_typed_prep(df, ["x", "y"])
    vec = prep.assembler(fitted.vector_columns(["x", "y"])).transform(fitted.model.transform(df))
    assert vec.count() == 2


def test_boolean_and_decimal_numbers(spark):
    from decimal import Decimal
    df = spark.createDataFrame([(True, Decimal("1.50")), (False, Decimal("2.50")), (None, None),
                                (True, Decimal("4.00"))], "b boolean, d decimal(18,2)")
    fitted = prep.fit_typed_prep(df, ["b", "d"])
    out = fitted.model.transform(df)
    assert out.schema["d__fill"].dataType.simpleString() == "decimal(18,2)"
    assert out.filter(F.col("b__fill").isNull() | F.col("d__fill").isNull()).count() == 0


def test_assembly_fails_naming_the_column(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 3.0)], "a double, b double")
    with pytest.raises(Exception, match="feature column b"):
        df.select(prep.assemble_array(df, ["a", "b"])).collect()


def test_bin_check_names_the_column(spark):
    df = spark.createDataFrame([(str(i),) for i in range(10)], "s string")
    assert prep.max_bins_check(df, ["s"], 10).first().ok is False
    with pytest.raises(ValueError, match="s \\(11 bins\\)"):
        prep.require_bins(df, ["s"], 10)


def test_name_routing_rules(spark):
    df = spark.createDataFrame([], "epk_id bigint, report_dt date, target int, open_nflag int, "
                               "loan_amt_3m double, visits_qty int, fee_amt_qty double, "
                               "plan_rate string, age int, has_deposit boolean")
    routes = schema.routes(df.schema, ["epk_id", "report_dt"], "target")
    assert routes == {"open_nflag": "passthrough", "loan_amt_3m": "median", "visits_qty": "zero",
                      "fee_amt_qty": "median", "plan_rate": "ordinal", "age": "dropped",
                      "has_deposit": "dropped"}
    order = [f for f, _ in schema.routed_order(df.schema, ["epk_id", "report_dt"], "target")]
    assert order == ["open_nflag", "loan_amt_3m", "fee_amt_qty", "visits_qty", "plan_rate"]


def test_candidates_reject_dates(spark):
    df = spark.createDataFrame([], "epk_id bigint, report_dt date, target int, opened date")
    with pytest.raises(TypeError, match="opened"):
        schema.candidates(df.schema, ["epk_id", "report_dt"], "target")


def test_named_prep_codes_and_fills(spark):
    fit = spark.createDataFrame(
        [(1, "b", 1.0, None, 1), (2, "a", 3.0, 2, None), (3, None, math.nan, 4, 0)],
        "k bigint, s string, v_amt double, c_qty int, f_nflag int")
    routes = {"f_nflag": "passthrough", "v_amt": "median", "c_qty": "zero", "s": "ordinal"}
    fitted = prep.fit_named_prep(fit, routes)
    apply = spark.createDataFrame([(9, "z", None, None, None)], "k bigint, s string, v_amt double, c_qty int, f_nflag int")
    row = fitted.transform(apply, list(routes), keep=["k"]).first()
    assert [row["f_nflag__fill"], row["v_amt__fill"], row["c_qty__fill"], row["s__fill"]] == [0.0, 2.0, 0.0, -1.0]
    row = fitted.transform(fit, list(routes), keep=["k"]).filter("k = 3").first()
    assert row["s__fill"] == -2.0 and row["v_amt__fill"] == 2.0


def test_statistics_come_from_fit_rows_only(spark):
    d = datetime.date(2022, 1, 31)
    fit = spark.createDataFrame([(1.0, "a"), (3.0, "a")], "x double, s string")
    other = spark.createDataFrame([(100.0, "q"), (None, None)], "x double, s string")
    fitted = prep.fit_typed_prep(fit, ["x", "s"])
    row = fitted.model.transform(other).filter(F.col("x").isNull()).first()
    assert row["x__fill"] in (1.0, 3.0)
    assert row["s__index"] == 1.0
    assert d.year == 2022


def test_exact_medians_need_no_quantile_lists_of_whole_columns(spark, monkeypatch):
    def refused(*_):
        raise AssertionError("one task merges these lists, which takes longer with every partition")
    monkeypatch.setattr(prep.F, "percentile_approx", refused)
    df = spark.range(30_001, numPartitions=40).select((F.col("id") * 7919 % 30_001).cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
    assert prep.exact_medians(df, ["x", "y"], collect_limit=100) == {"x": 15_000.0, "y": 0.0}
