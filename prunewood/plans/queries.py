"""Named table-level queries: each takes a session and a folder of Parquet tables.

The folder holds ``feature_snapshots`` (the labelled table), ``wide_snapshots`` (the same kind of
table with 100 candidates), ``predictions`` (scored rows of evaluated models),
``importance_log`` and ``round_metrics`` (logs of elimination runs) and ``candidate_scores``
(per-fold F1 of forward-selection runs), each stored as ``<folder>/<name>.parquet``. Jobs that
write keep their files under the session's shared working folder (``prunewood.session``).
"""

from __future__ import annotations

import datetime
import hashlib

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prunewood.operators import (
    elimination, forest as forests, metrics, prep, reports, rolling, schema, split, validation,
    weights,
)
from prunewood.plans import jobs, rfe
from prunewood.session import run_dir, run_timestamp, shared_dir
from prunewood.sources import load_table, read_feature_parquet, writers

KEYS = ["epk_id", "report_dt"]
LABEL = "target"
SEED = 42
FIT_UNTIL = datetime.date(2022, 12, 31)
PREDICTION_GROUP = ["model_id", "n_features", "set"]
PREDICTION_ROW = ["model_id", "n_features", "epk_id", "report_dt"]


# ---------------------------------------------------------------- inputs

def snapshots(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "feature_snapshots")


def clean(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """The clean rows, with all columns or with keys, label and the given ones."""
    return validation.clean_rows(snapshots(spark, base), KEYS, LABEL, columns)


def fit_rows(rows: DataFrame) -> DataFrame:
    """Rows that preparation statistics are learned from: snapshots up to the cut-off."""
    return rows.filter(F.col("report_dt") <= F.lit(FIT_UNTIL))


def predictions(spark: SparkSession, base: str) -> DataFrame:
    """Scored rows, one per model, round and key however often exported."""
    return load_table(spark, base, "predictions").dropDuplicates(PREDICTION_ROW)


def importance_rounds(spark: SparkSession, base: str) -> DataFrame:
    """Logged importances, one row per run, round and feature."""
    return load_table(spark, base, "importance_log").dropDuplicates(["run_id", "round", "feature"])


def candidate_folds(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "candidate_scores")


def _candidates(df: DataFrame, kind: str | None = None) -> list[str]:
    return [c.feature for c in schema.candidates(df.schema, KEYS, LABEL) if kind in (None, c.kind)]


# ---------------------------------------------------------------- validation

def validate_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Write clean and quarantined rows as tables; return the quarantined rows."""
    done = validation.validate_to_tables(snapshots(spark, base), KEYS, LABEL, run_dir(spark, "validation"))
    return spark.read.parquet(done.quarantine_path)


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    return validation.quarantine_summary(snapshots(spark, base), KEYS, LABEL)


# ---------------------------------------------------------------- sources and sinks

def read_feature_parquet_query(spark: SparkSession, base: str) -> DataFrame:
    return read_feature_parquet(spark, f"{base.rstrip('/')}/feature_snapshots.parquet", KEYS, LABEL)


def write_selected_table(spark: SparkSession, base: str) -> DataFrame:
    """Replace the ``selected_features`` table with three chosen features of the clean rows."""
    features = ["overdue_days_qty", "income_amt", "segment"]
    return writers.write_selected_table(clean(spark, base), "selected_features", KEYS, LABEL, features,
                                        location=_table_folder(spark))


def _table_folder(spark: SparkSession) -> str:
    """Where the named queries keep the files of the tables they write."""
    return f"{shared_dir(spark).rstrip('/')}/tables"


def write_report_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the metric report of the logged rounds as one CSV file and read it back."""
    report = reports.metric_history(load_table(spark, base, "round_metrics")).drop("run_id")
    folder = f"{shared_dir(spark).rstrip('/')}/reports"
    path = writers.write_report_csv(report, folder, "rfe", run_timestamp(), "metrics")
    return writers.read_report_csv(spark, path, "n_features int, set string, metric string, value double")


def _typed_forest(spark: SparkSession, base: str, params=forests.ForestParams(), test_path: str | None = None):
    """One elimination round's forest on every candidate: train rows, prep, model.

    With ``test_path`` the raw test rows are stored there, for use after the clean rows are released.
    """
    rows = clean(spark, base).cache()
    train, test = split.train_test(rows, KEYS, LABEL, SEED)
    w = weights.weight_values(train, LABEL)
    features = _candidates(rows)
    try:
        if test_path:
            test.write.parquet(test_path, mode="error")
            test = spark.read.parquet(test_path)
        prep.require_bins(rows, _candidates(rows, "string"), params.max_bins)
        scorer = rfe.ForestRounds(weights.with_sample_weight(train, LABEL, w), test, KEYS, LABEL,
                                  features, params)
    finally:
        rows.unpersist()
    return scorer, features, test


def save_model(spark: SparkSession, base: str) -> DataFrame:
    """Save a whole fitted pipeline, reload it, and score raw test rows with both.

    Returns the reloaded model's scores with ``matches``: whether the model before saving
    gave the same probability and prediction.
    """
    scorer, features, test = _typed_forest(spark, base, test_path=f"{run_dir(spark, 'save-model')}/test")
    try:
        record = scorer(features)
    finally:
        scorer.release()
    folder = f"{shared_dir(spark).rstrip('/')}/models"
    timestamp = jobs.fresh_timestamp(spark, [folder], "rfe")
    path = writers.save_model(record.model, folder, timestamp)
    reloaded = writers.load_model(path)
    before = jobs.score_with_model(record.model, test, KEYS).withColumnRenamed(
        "probability", "p0").withColumnRenamed("prediction", "y0")
    after = jobs.score_with_model(reloaded, test, KEYS)
    joined = after.join(before, on=KEYS, how="inner")
    return joined.select(*KEYS, "probability", "prediction",
                         ((F.col("p0") == F.col("probability")) & (F.col("y0") == F.col("prediction")))
                         .alias("matches"), F.lit(path).alias("model_path"))


# ---------------------------------------------------------------- selection jobs

def _rfe_folders(spark: SparkSession, base: str) -> tuple[str, str]:
    """Report folder and this input's model folder under the shared working folder."""
    root = shared_dir(spark).rstrip("/")
    digest = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{root}/reports", f"{root}/models/{digest}"


def rfe_selection_job(spark: SparkSession, base: str) -> DataFrame:
    """Recursive elimination down to one feature, with table, reports and model written."""
    report_folder, model_folder = _rfe_folders(spark, base)
    run = jobs.rfe_selection_job(spark, snapshots(spark, base), run_dir(spark, "rfe"),
                                 output_table="rfe_selected", report_folder=report_folder,
                                 model_folder=model_folder, table_location=_table_folder(spark), k=1)
    return run.selected


def resumed_rounds(spark: SparkSession, base: str) -> DataFrame:
    """Stop a three-feature elimination run after two rounds, start it again, and list all rounds."""
    folder = run_dir(spark, "rfe-journal")

    def run(name: str, on_round=None) -> jobs.RfeRun:
        return jobs.rfe_selection_job(spark, snapshots(spark, base), f"{folder}/{name}", output_table="rfe_selected_resumed",
                                      report_folder=f"{folder}/reports", table_location=_table_folder(spark), k=3,
                                      on_round=on_round, journal_folder=f"{folder}/journal")

    def stop_in_third(index: int, record) -> None:
        if index == 1:
            raise jobs.StopRun("stopped in round 2")

    try:
        run("first", stop_in_third)
    except jobs.StopRun:
        pass
    again = run("second")
    return rfe.rounds_frame(spark, again.rounds, "importance").withColumn("resumed", F.col("round") >= again.known_rounds)


def rfe_example_workload(spark: SparkSession, base: str) -> DataFrame:
    """Choose 50 of the 100 candidates of ``wide_snapshots`` with 300 trees a round, all outputs written."""
    report_folder, model_folder = _rfe_folders(spark, f"{base.rstrip('/')}/wide_snapshots")
    run = jobs.rfe_selection_job(spark, load_table(spark, base, "wide_snapshots"), run_dir(spark, "rfe"),
                                 output_table="rfe_selected_wide", report_folder=report_folder,
                                 model_folder=model_folder, table_location=_table_folder(spark), k=50, step=0.1,
                                 params=forests.ForestParams(num_trees=300))
    return run.selected


def out_of_time_job(spark: SparkSession, base: str) -> DataFrame:
    """Three features and a model from snapshots up to the cut-off, measured on each later month."""
    return jobs.out_of_time_job(spark, snapshots(spark, base), run_dir(spark, "out-of-time"), FIT_UNTIL)


def rerun_after_stop(spark: SparkSession, base: str) -> DataFrame:
    """Stop a three-feature elimination run after two rounds, then rerun it from the start."""
    report_folder, model_folder = _rfe_folders(spark, base)

    def stop_after_two(index: int, record) -> None:
        if index >= 1:
            raise jobs.StopRun(f"stopped after round {index}")

    try:
        jobs.rfe_selection_job(spark, snapshots(spark, base), run_dir(spark, "rfe"),
                               output_table="rfe_selected_k3", report_folder=report_folder,
                               model_folder=model_folder, table_location=_table_folder(spark), k=3,
                               on_round=stop_after_two)
    except jobs.StopRun:
        pass
    run = jobs.rfe_selection_job(spark, snapshots(spark, base), run_dir(spark, "rfe"),
                                 output_table="rfe_selected_k3", report_folder=report_folder,
                                 model_folder=model_folder, table_location=_table_folder(spark), k=3)
    return run.selected


def forward_selection_job(spark: SparkSession, base: str) -> DataFrame:
    """Forward selection of one feature on a 2,000-row sample, with its report written."""
    report_folder, _ = _rfe_folders(spark, base)
    run = jobs.forward_selection_job(spark, snapshots(spark, base), run_dir(spark, "sfs"),
                                     subsample=2000, report_folder=report_folder, k=1)
    return run.history


def latest_model_path(spark: SparkSession, base: str) -> str:
    """The latest elimination model saved for this input; runs the job if there is none."""
    report_folder, model_folder = _rfe_folders(spark, base)
    saved = sorted(n for n in writers.list_names(spark, model_folder) if n.startswith("model-rfe-"))
    if saved:
        return f"{model_folder}/{saved[-1]}"
    run = jobs.rfe_selection_job(spark, snapshots(spark, base), run_dir(spark, "rfe"),
                                 report_folder=report_folder, model_folder=model_folder, k=1)
    return run.paths["model"]


def score_snapshots_with_model(spark: SparkSession, base: str) -> DataFrame:
    """Score the December 2023 clean rows with the latest saved elimination model.

    The latest model saved for this input is used; without one, the elimination job runs
    first and saves it.
    """
    model = writers.load_model(latest_model_path(spark, base))
    latest = clean(spark, base).filter(F.col("report_dt") == F.lit(datetime.date(2023, 12, 31)))
    return jobs.score_with_model(model, latest, KEYS)


# ---------------------------------------------------------------- metrics over predictions

def confusion_counts(spark, base):
    return metrics.confusion_counts(predictions(spark, base), PREDICTION_GROUP)


def _threshold(spark, base, name, column):
    counts = metrics.confusion_counts(predictions(spark, base), PREDICTION_GROUP)
    return counts.select(*PREDICTION_GROUP, metrics.THRESHOLD_METRICS[name]().alias(column))


def accuracy(spark, base):
    return _threshold(spark, base, "accuracy", "accuracy")


def precision_by_label(spark, base):
    return _threshold(spark, base, "precisionByLabel", "precision")


def recall_by_label(spark, base):
    return _threshold(spark, base, "recallByLabel", "recall")


def f_measure_by_label(spark, base):
    return _threshold(spark, base, "fMeasureByLabel", "f1")


def area_under_roc(spark, base):
    return metrics.curve_areas(predictions(spark, base), PREDICTION_GROUP).select(
        *PREDICTION_GROUP, "area_under_roc")


def area_under_pr(spark, base):
    return metrics.curve_areas(predictions(spark, base), PREDICTION_GROUP).select(
        *PREDICTION_GROUP, "area_under_pr")


def area_under_roc_exact(spark, base):
    return metrics.curve_areas(predictions(spark, base), PREDICTION_GROUP).select(
        *PREDICTION_GROUP, "area_under_roc")


def area_under_pr_exact(spark, base):
    return metrics.curve_areas(predictions(spark, base), PREDICTION_GROUP).select(
        *PREDICTION_GROUP, "area_under_pr")


def evaluate_predictions(spark, base):
    return metrics.evaluate(predictions(spark, base), PREDICTION_GROUP)


# ---------------------------------------------------------------- forests

def fit_forest(spark, base):
    """Per-tree summary of the weighted forest of one elimination round on every candidate."""
    scorer, features, _ = _typed_forest(spark, base)
    try:
        cols = scorer.prep.vector_columns(features)
        model = forests.fit_forest(prep.assembler(cols).transform(scorer.train), scorer.params, LABEL)
        return forests.tree_summary(spark, model)
    finally:
        scorer.release()


def predict_forest(spark, base):
    """Test rows scored by the weighted forest: raw votes, probabilities, prediction."""
    scorer, features, _ = _typed_forest(spark, base)
    cols = scorer.prep.vector_columns(features)
    assembler = prep.assembler(cols)
    model = forests.fit_forest(assembler.transform(scorer.train), scorer.params, LABEL)
    scorer.train.unpersist()
    return forests.scored_rows(model.transform(assembler.transform(scorer.test)), KEYS)


def feature_importances(spark, base):
    scorer, features, _ = _typed_forest(spark, base)
    try:
        cols = scorer.prep.vector_columns(features)
        model = forests.fit_forest(prep.assembler(cols).transform(scorer.train), scorer.params, LABEL)
        return forests.importance_frame(spark, forests.importances(model, features))
    finally:
        scorer.release()


def rfe_round(spark, base):
    """Twelve train and test metrics of one elimination round on every candidate.

    The round's importances are written as a report under the shared folder.
    """
    scorer, features, _ = _typed_forest(spark, base)
    try:
        record = scorer(features)
    finally:
        scorer.release()
    writers.write_report_csv(forests.importance_frame(spark, record.importances),
                             f"{shared_dir(spark).rstrip('/')}/reports", "rfe", run_timestamp(), "round-importances")
    return spark.createDataFrame(rfe.round_metric_rows(record),
                                 "n_features int, set string, metric string, value double")


def _routed(df: DataFrame) -> dict[str, str]:
    return {f: t for f, t in schema.routes(df.schema, KEYS, LABEL).items() if t != "dropped"}


def fit_balanced_forest(spark, base):
    """Per-tree summary of the balanced forest trained on the rows outside fold 0.

    Beyond ``forests.MAX_BALANCED_ROWS`` rows, the forest is fitted on a uniform sample of them.
    """
    rows = clean(spark, base)
    routed = _routed(rows)
    folded = split.with_folds(rows.select(*KEYS, LABEL, *routed), KEYS, LABEL, 5, SEED).cache()
    train = folded.filter(F.col("fold") != 0)
    named = prep.fit_named_prep(train, routed)
    w = weights.weight_values(train, LABEL)
    n = train.count()
    chosen = split.at_most(train, KEYS, forests.MAX_BALANCED_ROWS, n, SEED)
    prepared = weights.with_sample_weight(named.transform(chosen, list(routed), keep=[*KEYS, LABEL]), LABEL, w)
    prepared = forests.stable_layout(
        prepared, KEYS, forests.training_partitions(min(n, forests.MAX_BALANCED_ROWS)))
    cols = [f + prep.FILL_SUFFIX for f in routed]
    try:
        forest = forests.grow_forest(prep.assembler(cols).transform(prepared), forests.BALANCED, LABEL)
    finally:
        folded.unpersist()
    return forests.tree_summary(spark, forest)


def forward_search_wide(spark, base):
    """Choose 50 of the wide table's candidates by forward selection over all clean rows."""
    folder = run_dir(spark, "sfs")
    run = jobs.forward_search_job(spark, load_table(spark, base, "wide_snapshots"), folder, f"{folder}/reports")
    return run.history


def forward_search_lazy(spark, base):
    """The same search, scoring a candidate again only while it may still win."""
    folder = run_dir(spark, "sfs")
    run = jobs.forward_search_job(spark, load_table(spark, base, "wide_snapshots"), folder, f"{folder}/reports", lazy=True)
    return run.history


# ---------------------------------------------------------------- preparation

def index_by_frequency(spark, base):
    rows = clean(spark, base)
    return prep.frequency_index(fit_rows(rows), rows, _candidates(rows, "string"))


def encode_ordinal(spark, base):
    rows = clean(spark, base)
    return prep.ordinal_codes(fit_rows(rows), rows, _candidates(rows, "string"))


def impute_median_approx(spark, base):
    rows = clean(spark, base)
    numbers = _candidates(rows, "numeric")
    fitted = prep.fit_typed_prep(fit_rows(rows), numbers)
    return prep.fill_report(rows, prep.typed_fill_values(fitted))


def impute_median_exact(spark, base):
    rows = clean(spark, base)
    median_cols = [f for f, t in schema.routes(rows.schema, KEYS, LABEL).items() if t == "median"]
    return prep.fill_report(rows, prep.exact_medians(fit_rows(rows), median_cols))


def impute_constant(spark, base):
    rows = clean(spark, base)
    zero_cols = [f for f, t in schema.routes(rows.schema, KEYS, LABEL).items() if t == "zero"]
    return prep.impute_constant(rows.select(*KEYS, *zero_cols), zero_cols)


def assemble_features(spark, base):
    """income_amt (exact median fill), card_txn_qty (0 fill), payroll_nflag (null as 0)."""
    rows = clean(spark, base)
    median = prep.exact_medians(fit_rows(rows), ["income_amt"])["income_amt"]
    filled = rows.select(
        *KEYS,
        F.coalesce(prep.as_number(rows, "income_amt"), F.lit(median)).alias("income_amt"),
        F.coalesce(F.col("card_txn_qty"), F.lit(0)).alias("card_txn_qty"),
        F.coalesce(F.col("payroll_nflag"), F.lit(0)).alias("payroll_nflag"))
    return filled.select(*KEYS, prep.assemble_array(filled, ["income_amt", "card_txn_qty", "payroll_nflag"]))


def typed_prep(spark, base):
    rows = clean(spark, base)
    features = _candidates(rows)
    fitted = prep.fit_typed_prep(fit_rows(rows), features)
    assembler = prep.assembler(fitted.vector_columns(features))
    out = assembler.transform(fitted.model.transform(rows))
    return out.select(*KEYS, vector_to_array("features").alias("features"))


def named_prep(spark, base):
    rows = clean(spark, base)
    ordered = [f for f, _ in schema.routed_order(rows.schema, KEYS, LABEL)]
    routed = _routed(rows)
    fitted = prep.fit_named_prep(fit_rows(rows), routed)
    prepared = fitted.transform(rows, ordered, keep=KEYS)
    return prepared.select(*KEYS, F.array(*[F.col(f + prep.FILL_SUFFIX) for f in ordered]).alias("features"))


def max_bins_check(spark, base):
    rows = clean(spark, base)
    return prep.max_bins_check(rows, _candidates(rows, "string"), 128)


def rolling_preparation(spark, base):
    """Fill values and string indexes of every month's twelve-month period, from statistics stored per month."""
    folder = run_dir(spark, "month-statistics")
    rows = clean(spark, base).persist()
    try:
        rolling.add_months(rows, folder, KEYS, "report_dt", LABEL)
    finally:
        rows.unpersist()
    return rolling.period_preparation(spark, folder)


# ---------------------------------------------------------------- logs of runs

def importance_history(spark, base):
    return reports.importance_history(importance_rounds(spark, base))


def best_round_features(spark, base):
    """Features of each run's best round on held-out rows."""
    return elimination.best_round_features(load_table(spark, base, "round_metrics"), importance_rounds(spark, base))


def rfe_metric_report_csv(spark, base):
    """Run recursive elimination with its defaults and read its metric report back."""
    folder = run_dir(spark, "rfe")
    run = jobs.rfe_selection_job(spark, snapshots(spark, base), folder, report_folder=f"{folder}/reports",
                                 model_folder=f"{folder}/models", k=1)
    return writers.read_report_csv(spark, run.paths["metrics"],
                                   "n_features int, set string, metric string, value double")


def metric_history(spark, base):
    return reports.metric_history(load_table(spark, base, "round_metrics"))


def selection_history(spark, base):
    """Each forward-selection run's picks; one CSV report per run is written as well."""
    history = reports.selection_history(candidate_folds(spark, base))
    folder = f"{shared_dir(spark).rstrip('/')}/selection-reports-{run_timestamp()}"
    write_selection_reports(history, folder)
    return history


def write_selection_reports(history: DataFrame, folder: str) -> None:
    """One CSV folder per run (feature, f1 in step order); a run's rows go to one task."""
    (history.repartition("run_id").sortWithinPartitions("run_id", "step")
     .select("run_id", "feature", "f1")
     .write.partitionBy("run_id").csv(folder, header=True, mode="error"))


def eliminate_by_quantile(spark, base):
    kept = elimination.eliminate_by_quantile(importance_rounds(spark, base), ["run_id", "round"], 0.2)
    return kept.select("run_id", "round", "feature", "importance", "threshold")


def keep_top_k(spark, base):
    kept = elimination.keep_top_k(importance_rounds(spark, base), ["run_id", "round"], 3)
    return kept.select("run_id", "round", "feature", "importance", "position")


def elimination_step(spark, base):
    kept = elimination.elimination_step(importance_rounds(spark, base), ["run_id", "round"], 0.2, 3)
    return kept.select("run_id", "round", "feature", "branch")


def final_features_by_run(spark, base):
    ranked = elimination.last_round_ranked(importance_rounds(spark, base))
    return ranked.select("run_id", "round", "feature", "importance", "rank")


# ---------------------------------------------------------------- model-free searches

def _statistics(spark, base) -> tuple[dict[str, float], list[str]]:
    numbers = rfe.numeric_candidates(snapshots(spark, base), KEYS, LABEL)
    rows = clean(spark, base, numbers).select(LABEL, *numbers).cache()
    try:
        fills = prep.exact_medians(rows, numbers)
        return rfe.correlation_statistics(rows, numbers, LABEL, fills), numbers
    finally:
        rows.unpersist()


def rfe_with_statistic(spark, base):
    stats, numbers = _statistics(spark, base)
    rounds = rfe.eliminate(spark, numbers, rfe.statistic_rounds(stats), k=3, step=0.2)
    return rfe.rounds_frame(spark, rounds)


# ---------------------------------------------------------------- schema, splits, weights

def candidate_features(spark, base):
    return schema.candidate_features(snapshots(spark, base), KEYS, LABEL)


def route_columns(spark, base):
    return schema.route_columns(snapshots(spark, base), KEYS, LABEL)


def project_selected(spark, base):
    return schema.project_selected(snapshots(spark, base), KEYS, LABEL, ["segment", "income_amt"])


def subsample(spark, base):
    return split.subsample(clean(spark, base), KEYS, 500, SEED)


def stratified_tiles(spark, base):
    return split.stratified_tiles(clean(spark, base, []), KEYS, LABEL, 5, SEED)


def stratified_kfold(spark, base):
    return split.stratified_kfold(clean(spark, base, []), KEYS, LABEL, 5, SEED)


def sample_folds(spark, base):
    return split.sample_folds(clean(spark, base, []), KEYS, LABEL, 500, 5, SEED)


def fold_class_weights(spark, base):
    return weights.fold_class_weights(stratified_kfold(spark, base), LABEL)


def holdout_split(spark, base):
    return split.holdout_split(clean(spark, base), KEYS, LABEL, SEED)


def client_split(spark, base):
    """Tiles and sets that keep all rows of a client together."""
    tiles = split.client_tiles(clean(spark, base, []), KEYS, "epk_id", LABEL, 5, SEED)
    return tiles.withColumn("set", F.when(F.col("tile") == 1, "test").otherwise("train"))


def split_overlap(spark, base):
    train, test = split.train_test(clean(spark, base, []), KEYS, LABEL, SEED)
    return split.split_overlap(train, test, KEYS)


def tile_counts(spark, base):
    return split.tile_counts(stratified_tiles(spark, base), LABEL)


def class_weights(spark, base):
    train, _ = split.train_test(clean(spark, base, []), KEYS, LABEL, SEED)
    return weights.class_weights(train, LABEL).orderBy(LABEL)


def with_sample_weight(spark, base):
    train, _ = split.train_test(clean(spark, base, []), KEYS, LABEL, SEED)
    w = weights.weight_values(train, LABEL)
    return weights.with_sample_weight(train, LABEL, w).select(*KEYS, LABEL, "sample_weight")
