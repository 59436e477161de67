import datetime

from pyspark.sql import functions as F

from prunewood.operators import validation
from prunewood.operators.forest import ForestParams
from prunewood.plans import jobs
from prunewood.plans.queries import snapshots

UNTIL = datetime.date(2022, 12, 31)


def test_later_months_are_measured_and_leave_the_model_alone(spark, sf001, tmp_path):
    rows = snapshots(spark, sf001).select("epk_id", "report_dt", "target", "income_amt", "overdue_days_qty", "age", "segment")
    small = ForestParams(num_trees=5, max_depth=3)

    def run(table, name):
        found = jobs.out_of_time_job(spark, table, str(tmp_path / name), UNTIL, k=2, params=small).collect()
        return {(r.month, r.metric): r for r in found}

    found = run(rows, "whole")
    future = validation.clean_rows(rows, ["epk_id", "report_dt"], "target").filter(F.col("report_dt") > F.lit(UNTIL))
    sizes = {r.month: r["count"] for r in future.groupBy(F.trunc("report_dt", "month").alias("month")).count().collect()}
    assert {month: r.n_rows for (month, _), r in found.items()} == sizes
    assert len(found) == 6 * len(sizes)
    assert all(r.value is None or 0 <= r.value <= 1 for r in found.values())

    # rows that aren't clean are set aside, later ones and those without a date too
    aside = spark.read.parquet(str(tmp_path / "whole" / "validation" / "quarantine"))
    assert sorted(map(str, aside.collect())) == sorted(map(str, validation.quarantined_rows(rows, ["epk_id", "report_dt"], "target").collect()))
    assert aside.filter(F.col("report_dt") > F.lit(UNTIL)).count() > 0 and aside.filter("report_dt IS NULL").count() > 0

    # without the other months, a month's figures stay as they are
    month = max(sizes)
    alone = run(rows.filter((F.col("report_dt") <= F.lit(UNTIL)) | (F.trunc("report_dt", "month") == F.lit(month))), "part")
    assert alone == {key: r for key, r in found.items() if key[0] == month}
