import datetime
import os

import pytest
from pyspark.sql import functions as F

from prunewood.operators import reports
from prunewood.sources import readers, writers

KEYS = ["epk_id", "report_dt"]


def test_read_parquet_orders_keys_and_fails_on_missing(spark, tmp_path):
    df = spark.createDataFrame([(1.0, 1, datetime.date(2023, 1, 31), 0)], "x double, epk_id bigint, report_dt date, target int")
    path = str(tmp_path / "t.parquet")
    df.write.parquet(path)
    out = readers.read_feature_parquet(spark, path, KEYS, "target")
    assert out.columns == ["epk_id", "report_dt", "target", "x"]
    with pytest.raises(ValueError, match="label_col"):
        readers.read_feature_parquet(spark, path, KEYS, "label_col")


def test_read_table_lists_nested_folders(spark, tmp_path):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0)], "epk_id bigint, x double")
    df.write.parquet(str(tmp_path / "loc" / "a"))
    df.write.parquet(str(tmp_path / "loc" / "b" / "c"))
    spark.sql(f"CREATE TABLE nested_t (epk_id bigint, x double) USING parquet LOCATION '{tmp_path / 'loc'}'")
    try:
        assert readers.read_feature_table(spark, "nested_t").count() == 4
    finally:
        spark.sql("DROP TABLE nested_t")


def test_selected_table_is_replaced_not_appended(spark):
    df = spark.createDataFrame([(1, datetime.date(2023, 1, 31), 0, 1.0, "a", None)],
                               "epk_id bigint, report_dt date, target int, x double, s string, y double")
    for _ in range(2):
        out = writers.write_selected_table(df, "sel_t", KEYS, "target", ["y", "s"])
    assert out.columns == ["epk_id", "report_dt", "target", "y", "s"]
    assert out.count() == 1 and out.first().y is None
    with pytest.raises(ValueError, match="nope"):
        writers.write_selected_table(df, "sel_t", KEYS, "target", ["nope"])
    with pytest.raises(ValueError, match="reading"):
        writers.write_selected_table(spark.read.table("sel_t"), "sel_t", KEYS, "target", ["s"])
    assert spark.read.table("sel_t").count() == 1


def test_report_csv_round_trip(spark, tmp_path):
    rows = [(5, "train", "accuracy", 0.5), (5, "test", "accuracy", None), (5, "test", "areaUnderPR", 1.0e-4)]
    df = spark.createDataFrame(rows, "n_features int, set string, metric string, value double")
    folder = str(tmp_path / "reports" / "new")
    path = writers.write_report_csv(df, folder, "rfe", "2024-01-02T03-04-05", "metrics")
    assert os.listdir(folder) == ["rfe-2024-01-02T03-04-05-metrics.csv"]
    with open(os.path.join(folder, os.listdir(folder)[0])) as fh:
        assert fh.readline().strip() == "n_features,set,metric,value"
    back = writers.read_report_csv(spark, path, "n_features int, set string, metric string, value double")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    writers.write_report_csv(df.limit(1), folder, "rfe", "2024-01-02T03-04-05", "metrics")
    assert writers.read_report_csv(spark, path, df.schema).count() == 1


def test_importance_report_has_round_columns(spark):
    log = spark.createDataFrame([(0, 0, "a", 0.5), (0, 0, "b", 0.5), (0, 1, "a", 1.0)],
                                "run_id long, round int, feature string, importance double")
    report = reports.importance_report(reports.importance_history(log), 2)
    assert report.columns == ["feature", "0", "1"]
    assert {r.feature: (r["0"], r["1"]) for r in report.collect()} == {"a": (0.5, 1.0), "b": (0.5, None)}


def test_one_selection_report_per_run(spark, tmp_path):
    from prunewood.plans import queries
    history = spark.createDataFrame([(1, 2, "b", 0.5), (1, 1, "a", 0.4), (2, 1, "c", 0.9)],
                                    "run_id bigint, step int, feature string, f1 double")
    folder = str(tmp_path / "sel")
    queries.write_selection_reports(history, folder)
    runs = sorted(p for p in os.listdir(folder) if p.startswith("run_id="))
    assert runs == ["run_id=1", "run_id=2"]
    parts = [f for f in os.listdir(os.path.join(folder, "run_id=1")) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(folder, "run_id=1", parts[0])) as fh:
        assert fh.read().splitlines() == ["feature,f1", "a,0.4", "b,0.5"]


def test_partitioned_parquet_keeps_every_column_and_row(spark, tmp_path):
    import datetime
    rows = [(i, datetime.date(2023, 1 + i % 3, 28), i % 2, None if i % 5 == 0 else i % 2, f"s{i}") for i in range(30)]
    df = spark.createDataFrame(rows, "epk_id bigint, report_dt date, target int, payroll_nflag int, segment string")
    df.write.partitionBy("report_dt", "payroll_nflag").parquet(str(tmp_path / "parts"))
    back = readers.read_feature_parquet(spark, str(tmp_path / "parts"))
    assert back.columns[:3] == ["epk_id", "report_dt", "target"]
    assert dict(back.dtypes) == dict(df.dtypes)
    assert sorted(map(str, back.select(df.columns).collect())) == sorted(map(str, df.collect()))


def test_files_of_nested_plain_folders_are_read(spark, tmp_path):
    df = spark.createDataFrame([(1, 2, 0)], "epk_id bigint, report_dt int, target int")
    for name in ("a", "b"):
        df.write.parquet(str(tmp_path / "nested" / name))
    assert readers.read_feature_parquet(spark, str(tmp_path / "nested")).count() == 2
