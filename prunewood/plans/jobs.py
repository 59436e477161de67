"""The two selection jobs, end to end.

``rfe_selection_job``: validate and quarantine; split by stratified tiles (a fifth of each
class is test) and check that train and test share no key; weight training rows by class;
run recursive elimination on forest importances, recording twelve train and test metrics
per round; write the importance report, the metric report, the last round's whole model
(when a model folder is given) and the selected table (keys, label and chosen features,
raw values, every clean row).

``forward_selection_job``: validate and quarantine; route columns by name and report those
no rule takes; draw one exact uniform sample and cut it into stratified folds; run forward
selection on the mean cross-validated F1 of a class-balanced forest; write the pick report.

Every write is its own step and every output carries the run's timestamp, so a run that
stops part-way leaves the files it wrote as they are and a rerun writes new ones.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prunewood.operators import (
    elimination, forest as forests, metrics, prep, reports, schema, split, validation, weights,
)
from prunewood.plans import forest_search, journal, rfe, sfs
from prunewood.session import TIMESTAMP_FORMAT
from prunewood.sources import writers

LOG = logging.getLogger(__name__)

KEYS = ("epk_id", "report_dt")
LABEL = "target"


class StopRun(Exception):
    """Raised by a round callback to stop a run part-way."""


def fresh_timestamp(spark: SparkSession, folders: Sequence[str], kind: str) -> str:
    """A run timestamp that no existing report or model in the folders already uses."""
    now = datetime.datetime.now().replace(microsecond=0)
    taken = set()
    for folder in folders:
        for name in writers.list_names(spark, folder):
            taken.add(name)
    while any(kind + "-" + now.strftime(TIMESTAMP_FORMAT) in name for name in taken):
        now += datetime.timedelta(seconds=1)
    return now.strftime(TIMESTAMP_FORMAT)


@dataclass
class RfeRun:
    selected: DataFrame
    features: list[str]
    rounds: list[rfe.Round]
    timestamp: str
    table: DataFrame | None = None
    paths: dict[str, str] = field(default_factory=dict)
    known_rounds: int = 0


def rfe_selection_job(
    spark: SparkSession,
    snapshots: DataFrame,
    work: str,
    output_table: str | None = None,
    report_folder: str | None = None,
    model_folder: str | None = None,
    table_location: str | None = None,
    k: int = 1,
    step: float = 0.2,
    params: forests.ForestParams = forests.ForestParams(),
    keys: Sequence[str] = KEYS,
    label: str = LABEL,
    on_round: Callable[[int, rfe.Round], None] | None = None,
    journal_folder: str | None = None,
) -> RfeRun:
    """Choose ``k`` features by recursive elimination; see the module docstring.

    With ``journal_folder`` every finished round is recorded there. A run that stopped and is started
    again with the same parameters and input then goes on after its last finished round, and ``known_rounds``
    says how many it took over.

    ``work`` is a new folder for this run's intermediate tables. ``table_location``, when
    given, holds the selected table's files (an external table). Returns the final round's
    features with importance and rank (1 = highest, ties by name).
    """
    keys = list(keys)
    folders = [f for f in (report_folder, model_folder) if f]
    timestamp = fresh_timestamp(spark, folders, "rfe")
    checked = validation.validate_to_tables(snapshots, keys, label, f"{work.rstrip('/')}/validation")
    clean = spark.read.parquet(checked.clean_path)
    features = [c.feature for c in schema.candidates(clean.schema, keys, label)]
    strings = [c.feature for c in schema.candidates(clean.schema, keys, label) if c.kind == "string"]
    rfe.check_arguments(len(features), k, step)
    prep.require_bins(clean, strings, params.max_bins)
    make_rounds, known = weighted_rounds(keys, label, features, params), 0
    if journal_folder:
        log = journal.Journal(spark, journal_folder, journal.run_identity(clean, keys=keys, label=label, k=k, step=step, params=params))
        known, fit_rounds = len(log.rounds), make_rounds

        def make_rounds(train: DataFrame, test: DataFrame) -> journal.JournaledRounds:
            return journal.JournaledRounds(fit_rounds(train, test), log, refit=k if model_folder else 0)
    rounds = eliminate_on_split(
        spark, split.holdout_split(clean, keys, label, params.seed), f"{work.rstrip('/')}/split", keys, label, features,
        k, step, make_rounds, on_round)
    final = rounds[-1]
    result = RfeRun(final_ranking(spark, final), list(final.features), rounds, timestamp, known_rounds=known)
    if report_folder:
        result.paths["importances"] = writers.write_report_csv(
            importance_report(spark, rounds), report_folder, "rfe", timestamp, "importances")
        result.paths["metrics"] = writers.write_report_csv(
            metric_report(spark, rounds), report_folder, "rfe", timestamp, "metrics")
    if model_folder:
        result.paths["model"] = writers.save_model(final.model, model_folder, timestamp)
    if output_table:
        result.table = writers.write_selected_table(clean, output_table, keys, label, final.features,
                                                    location=table_location)
    return result


RoundScorer = Callable[[DataFrame, DataFrame], rfe.ForestRounds]


def weighted_rounds(keys: Sequence[str], label: str, features: Sequence[str], params: forests.ForestParams) -> RoundScorer:
    """Rounds with forests on training rows weighted by class."""
    def make(train: DataFrame, test: DataFrame) -> rfe.ForestRounds:
        train = weights.with_sample_weight(train, label, weights.weight_values(train, label))
        return rfe.ForestRounds(train, test, keys, label, features, params)
    return make


def eliminate_on_split(spark: SparkSession, parts: DataFrame, path: str, keys: Sequence[str], label: str,
                       features: Sequence[str], k: int, step: float, make_rounds: RoundScorer,
                       on_round: Callable[[int, rfe.Round], None] | None = None) -> list[rfe.Round]:
    """Store rows that carry their ``set`` (train or test) under ``path`` and run the elimination rounds on them.

    The split is written once: train and test then come from one computation of the tiles,
    and the rounds read a short lineage.
    """
    parts.write.parquet(path, mode="error")
    train, test = stored_sets(spark, path)
    split.check_no_overlap(train, test, keys)
    scorer = make_rounds(train, test)
    rounds: list[rfe.Round] = []

    def score(current: list[str]) -> rfe.Round:
        record = scorer(current)
        rounds.append(record)
        if on_round is not None:
            on_round(len(rounds) - 1, record)
        return record

    try:
        rfe.eliminate(spark, features, score, k, step)
    finally:
        scorer.release()
    return rounds


def stored_sets(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The train and the test rows of a stored split."""
    parts = spark.read.parquet(path)
    return tuple(parts.filter(F.col("set") == name).drop("set") for name in ("train", "test"))


def final_ranking(spark: SparkSession, record: rfe.Round) -> DataFrame:
    """The final round's features: feature, importance, rank."""
    frame = forests.importance_frame(spark, record.importances).withColumn("__g", F.lit(0))
    return elimination.rank_features(frame, ["__g"]).select("feature", "importance", "rank")


def importance_report(spark: SparkSession, rounds: Sequence[rfe.Round]) -> DataFrame:
    """feature, then one column per round: the feature's importance, empty once gone."""
    rows = [(0, r, f, float(v)) for r, rec in enumerate(rounds) for f, v in rec.importances.items()]
    log = spark.createDataFrame(rows, "run_id long, round int, feature string, importance double")
    history = reports.importance_history(log)
    return reports.importance_report(history, len(rounds)).orderBy("feature")


def metric_report(spark: SparkSession, rounds: Sequence[rfe.Round]) -> DataFrame:
    """n_features, set, metric, value: twelve rows per round."""
    rows = [row for rec in rounds for row in rfe.round_metric_rows(rec)]
    return spark.createDataFrame(rows, "n_features int, set string, metric string, value double")


@dataclass
class ForwardRun:
    history: DataFrame
    dropped: list[str]
    timestamp: str
    paths: dict[str, str] = field(default_factory=dict)


def forward_selection_job(
    spark: SparkSession,
    snapshots: DataFrame,
    work: str,
    subsample: int,
    report_folder: str | None = None,
    k: int = 1,
    folds: int = 5,
    params: forests.ForestParams = forests.BALANCED,
    seed: int = 42,
    keys: Sequence[str] = KEYS,
    label: str = LABEL,
    threads: int = sfs.DEFAULT_THREADS,
) -> ForwardRun:
    """Choose ``k`` features by forward selection; see the module docstring.

    Returns (step, feature, f1) per step; ``dropped`` lists the columns no routing rule
    takes.
    """
    keys = list(keys)
    timestamp = fresh_timestamp(spark, [report_folder] if report_folder else [], "sfs")
    params = forests.ForestParams(**{**params.__dict__, "seed": seed})
    checked = validation.validate_to_tables(snapshots, keys, label, f"{work.rstrip('/')}/validation")
    clean = spark.read.parquet(checked.clean_path)
    routed = {f: t for f, t in schema.routes(clean.schema, keys, label).items() if t != "dropped"}
    dropped = schema.dropped_columns(clean, keys, label)
    if dropped:
        LOG.warning("no routing rule takes column(s) %s; they are not candidates", ", ".join(dropped))
    if len(routed) <= k:
        raise ValueError(f"forward selection needs more than {k} candidates, got {len(routed)}")
    sample = split.subsample(clean.select(*keys, label, *routed), keys, subsample, seed)
    sample_path = f"{work.rstrip('/')}/sample"
    split.with_folds(sample, keys, label, folds, seed).write.parquet(sample_path, mode="error")
    rows = spark.read.parquet(sample_path)
    scorer = sfs.CrossValidatedF1(rows, keys, label, routed, params,
                                  partitions=sfs.sample_partitions(subsample))
    try:
        picks = sfs.select_forward(spark, list(routed), scorer, k, threads)
    finally:
        scorer.release()
    history = spark.createDataFrame(picks, "step int, feature string, f1 double")
    result = ForwardRun(history, dropped, timestamp)
    if report_folder:
        result.paths["selected-features"] = writers.write_report_csv(
            history.orderBy("step").select("feature", "f1"), report_folder, "sfs", timestamp,
            "selected-features")
    return result


def forward_search_job(
    spark: SparkSession,
    snapshots: DataFrame,
    work: str,
    report_folder: str | None = None,
    k: int = 50,
    folds: int = 5,
    trees: int = 100,
    seed: int = 42,
    keys: Sequence[str] = KEYS,
    label: str = LABEL,
    lazy: bool = False,
) -> ForwardRun:
    """Choose ``k`` features by forward selection over all clean rows.

    The same search as ``forward_selection_job`` without its sample: all candidates of a step are scored
    by one Spark job (``prunewood.plans.forest_search``). ``history`` has step, feature and f1;
    with ``lazy`` a candidate is scored again only while it may still win, and ``history`` also has how many
    candidates remained and how many were scored.
    """
    keys, folder = list(keys), work.rstrip("/")
    timestamp = fresh_timestamp(spark, [report_folder] if report_folder else [], "sfs")
    checked = validation.validate_to_tables(snapshots, keys, label, f"{folder}/validation")
    rows, routed, dropped = folded_rows(spark, spark.read.parquet(checked.clean_path), keys, label, folds, seed, folder)
    scorer = forest_search.SharedForests(rows, keys, label, routed, folder, trees, seed)
    try:
        if lazy:
            picks = sfs.select_lazily(spark, list(routed), scorer, k)
        else:
            picks = sfs.select_by_steps(spark, list(routed), scorer, k)
    finally:
        scorer.release()
    columns = "step int, feature string, f1 double" + (", remaining int, scored int" if lazy else "")
    result = ForwardRun(spark.createDataFrame(picks, columns), dropped, timestamp)
    if report_folder:
        result.paths["selected-features"] = writers.write_report_csv(
            result.history.orderBy("step").select("feature", "f1"), report_folder, "sfs", timestamp, "selected-features")
        if lazy:
            saved = result.history.orderBy("step").select(
                "step", ((F.col("remaining") - F.col("scored")) * folds).alias("forests_saved"),
                (F.col("remaining") * folds).alias("forests_of_full_search"))
            result.paths["forests-saved"] = writers.write_report_csv(saved, report_folder, "sfs", timestamp, "forests-saved")
    return result


def folded_rows(spark: SparkSession, rows: DataFrame, keys: list[str], label: str, folds: int, seed: int,
                 folder: str) -> tuple[DataFrame, dict[str, str], list[str]]:
    """Store the routed columns of the rows with their fold; also each column's treatment and the columns without one."""
    routed = {f: t for f, t in schema.routes(rows.schema, keys, label).items() if t != "dropped"}
    dropped = schema.dropped_columns(rows, keys, label)
    if dropped:
        LOG.warning("no routing rule takes column(s) %s; they are not candidates", ", ".join(dropped))
    split.with_folds(rows.select(*keys, label, *routed), keys, label, folds, seed).write.parquet(
        f"{folder}/folds", mode="error")
    return spark.read.parquet(f"{folder}/folds"), routed, dropped


def score_with_model(model: PipelineModel, rows: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Score raw rows with a saved selection model: keys, class-1 probability, prediction."""
    out = model.transform(rows)
    return out.select(*keys, forests.class1_score().alias("probability"), F.col("prediction"))


def out_of_time_job(
    spark: SparkSession,
    snapshots: DataFrame,
    work: str,
    until: datetime.date,
    k: int = 3,
    params: forests.ForestParams = forests.ForestParams(),
    keys: Sequence[str] = KEYS,
    date: str = "report_dt",
    label: str = LABEL,
) -> DataFrame:
    """Select features and fit on snapshots up to ``until``, then measure each later month.

    Returns month (its first day), n_rows, metric and value: six metrics for every month with
    clean rows. All rows are validated together, and those that aren't clean are quarantined, whatever
    their date. ``date`` is one of the keys, so no later row can change which earlier ones are clean, nor
    the features or the model. An area is null if a month lacks a class.
    """
    folder = work.rstrip("/")
    checked = validation.validate_to_tables(snapshots, list(keys), label, f"{folder}/validation")
    clean = spark.read.parquet(checked.clean_path)
    past, future = clean.filter(F.col(date) <= F.lit(until)), clean.filter(F.col(date) > F.lit(until))
    run = rfe_selection_job(spark, past, f"{folder}/past", k=k, params=params, keys=keys, label=label)
    scored = run.rounds[-1].model.transform(future).select(
        F.trunc(date, "month").alias("month"), label, forests.class1_score().alias("score"), "prediction")
    scored.write.parquet(f"{folder}/scored", mode="error")
    scored = spark.read.parquet(f"{folder}/scored")
    months = scored.groupBy("month").agg(F.count("*").alias("n_rows"))
    return (metrics.evaluate(scored, ["month"], label=label).join(months, "month")
            .select("month", "n_rows", "metric", "value"))
