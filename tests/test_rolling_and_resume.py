"""Preparation from monthly statistics, and runs that go on after their last finished round."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from prunewood.operators import rolling
from prunewood.operators.forest import ForestParams
from prunewood.plans import jobs, queries as q

KEYS = ["epk_id", "report_dt"]
SMALL = ForestParams(num_trees=5, max_depth=4, max_bins=128)


def months_back(day, n):
    return (day.year * 12 + day.month - 1) - n


def plain_preparation(rows, columns):
    """(month, column) -> (values of the period, or their counts for strings)."""
    by_month = collections.defaultdict(list)
    for r in rows:
        by_month[months_back(r.report_dt, 0)].append(r)
    out = {}
    for end in by_month:
        period = [r for m in range(end - 11, end + 1) for r in by_month.get(m, ())]
        for c in columns:
            out[end, c] = [r[c] for r in period if r[c] is not None and not (isinstance(r[c], float) and math.isnan(r[c]))]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_equal_a_plain_version(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    clean = q.clean(spark, base)
    kinds = {c: t for c, t in clean.dtypes if c not in (*KEYS, "target")}
    expected = plain_preparation(clean.collect(), kinds)
    found = {(months_back(r.month, 0), r.column): r for r in q.rolling_preparation(spark, base).collect()}
    assert set(found) == set(expected)
    for key, values in expected.items():
        row = found[key]
        assert row.n_values == len(values)
        if kinds[key[1]] == "string":
            counts = collections.Counter(values)
            assert row.fill_value is None and row.labels == sorted(counts, key=lambda v: (-counts[v], v))
        elif not values:
            assert row.fill_value == 0 and row.labels is None
        else:
            ordered, m = sorted(map(float, values)), len(values)
            low, high = max(1, math.floor(0.499 * m)), math.ceil(0.501 * m)
            assert row.fill_value in ordered[low - 1:high] and row.labels is None


def test_a_new_month_reads_only_its_own_rows(spark, sf001, tmp_path):
    clean = q.clean(spark, sf001).persist()
    early = clean.filter("report_dt < '2022-03-01'")
    folder = str(tmp_path / "statistics")
    assert len(rolling.add_months(early, folder, KEYS, "report_dt", "target")) == 14
    before = {(r.month, r.column): r for r in rolling.period_preparation(spark, folder).collect()}
    # older rows can't be read any more: their values stop the job
    broken = clean.withColumn("income_amt", F.when(F.col("report_dt") < "2022-03-01", F.raise_error(F.lit("old row read")).cast("double"))
                              .otherwise(F.col("income_amt")))
    added = rolling.add_months(broken.filter("report_dt < '2022-05-01'"), folder, KEYS, "report_dt", "target")
    assert added == ["2022-03-01", "2022-04-01"]
    after = {(r.month, r.column): r for r in rolling.period_preparation(spark, folder).collect()}
    assert {k: r for k, r in after.items() if k in before} == before and len(after) > len(before)
    assert rolling.add_months(broken.filter("report_dt < '2022-05-01'"), folder, KEYS, "report_dt", "target") == []


@pytest.mark.parametrize("stop", [0, 2])
def test_a_stopped_run_goes_on(spark, sf001, tmp_path, stop):
    rows = q.snapshots(spark, sf001).select(*KEYS, "target", "income_amt", "credit_limit", "card_txn_qty", "age", "segment", "overdue_rate")
    fitted = []

    def run(name, stop_at=None, seed=1):
        def on_round(index, record):
            if record.model is not None:
                fitted.append((name, index))
            if index == stop_at:
                raise jobs.StopRun
        params = ForestParams(**{**SMALL.__dict__, "seed": seed})
        return jobs.rfe_selection_job(spark, rows, str(tmp_path / name), k=2, params=params, on_round=on_round,
                                      journal_folder=str(tmp_path / "journal") if name != "whole" else None)

    whole = run("whole")
    with pytest.raises(jobs.StopRun):
        run("stopped", stop)
    again = run("again")
    assert again.known_rounds == stop + 1
    assert [i for name, i in fitted if name == "again"] == list(range(stop + 1, len(whole.rounds)))
    assert [(r.features, r.importances, r.metrics) for r in again.rounds] == [
        (r.features, r.importances, r.metrics) for r in whole.rounds]
    assert run("other", seed=2).known_rounds == 0
