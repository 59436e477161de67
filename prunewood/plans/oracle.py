"""SQL that restates what the queries return, for checking them with another engine.

Each constant is a DuckDB query over the Parquet tables registered as views under their
own names (``feature_snapshots``, ``predictions``, ``importance_log``, ``round_metrics``,
``candidate_scores``). Queries whose rows depend on a seeded shuffle, an approximate
quantile or a fitted forest have no SQL here; their tests check their laws instead.
"""

from __future__ import annotations

SNAPSHOT_COLUMNS = (
    "epk_id", "report_dt", "target", "income_amt", "loan_amt_3m", "balance_nv",
    "utilization_rate", "overdue_rate", "card_txn_qty", "overdue_days_qty", "fee_amt_qty",
    "payroll_nflag", "mobile_nflag", "segment", "region_name", "plan_rate", "channel", "age",
    "tenure_months", "credit_limit", "has_deposit", "base_rate",
)
STRING_FEATURES = ("segment", "region_name", "plan_rate", "channel")
MEDIAN_FEATURES = ("income_amt", "loan_amt_3m", "balance_nv", "utilization_rate", "overdue_rate",
                   "fee_amt_qty", "base_rate")
NUMERIC_FEATURES = ("income_amt", "loan_amt_3m", "balance_nv", "utilization_rate", "overdue_rate",
                    "card_txn_qty", "overdue_days_qty", "fee_amt_qty", "payroll_nflag",
                    "mobile_nflag", "age", "tenure_months", "credit_limit", "has_deposit", "base_rate")

# Distinct rows with their validation reason, and the clean rows among them.
TAGGED_ROWS_CTE = """
tagged_distinct AS (SELECT DISTINCT * FROM feature_snapshots),
tagged_keys AS (
  SELECT epk_id, report_dt, COUNT(*) AS key_rows FROM tagged_distinct
  WHERE epk_id IS NOT NULL AND report_dt IS NOT NULL GROUP BY epk_id, report_dt
),
tagged AS (
  SELECT d.*,
         CASE WHEN d.epk_id IS NULL OR d.report_dt IS NULL THEN 'null_key'
              WHEN d.target IS NULL OR d.target NOT IN (0, 1) THEN 'bad_label'
              WHEN k.key_rows > 1 THEN 'repeated_key' END AS reason
  FROM tagged_distinct d
  LEFT JOIN tagged_keys k ON d.epk_id = k.epk_id AND d.report_dt = k.report_dt
),
clean AS (SELECT * EXCLUDE (reason) FROM tagged WHERE reason IS NULL)
"""

QUARANTINED_ROWS_SQL = f"WITH {TAGGED_ROWS_CTE} SELECT * FROM tagged WHERE reason IS NOT NULL"

QUARANTINE_COUNTS_SQL = f"""
WITH {TAGGED_ROWS_CTE}
SELECT COALESCE(reason, 'clean') AS reason, COUNT(*)::BIGINT AS rows FROM tagged GROUP BY 1
UNION ALL
SELECT 'exact_copy', ((SELECT COUNT(*) FROM feature_snapshots) - (SELECT COUNT(*) FROM tagged))::BIGINT
"""

STORED_SNAPSHOTS_SQL = "SELECT * FROM feature_snapshots"

PROJECTED_SNAPSHOTS_SQL = "SELECT epk_id, report_dt, target, segment, income_amt FROM feature_snapshots"

SELECTED_CLEAN_COLUMNS_SQL = f"""
WITH {TAGGED_ROWS_CTE}
SELECT epk_id, report_dt, target, overdue_days_qty, income_amt, segment FROM clean
"""

ZERO_FILLED_COUNTS_SQL = f"""
WITH {TAGGED_ROWS_CTE}
SELECT epk_id, report_dt, COALESCE(card_txn_qty, 0) AS card_txn_qty,
       COALESCE(overdue_days_qty, 0) AS overdue_days_qty FROM clean
"""

# ---------------------------------------------------------------- metrics over predictions

PREDICTION_ROWS_CTE = """
scored AS (
  SELECT model_id, n_features, "set", ANY_VALUE(target) AS target, ANY_VALUE(score) AS score,
         ANY_VALUE(prediction) AS prediction
  FROM predictions GROUP BY model_id, n_features, epk_id, report_dt, "set"
),
confusion AS (
  SELECT model_id, n_features, "set",
         COUNT(*) FILTER (WHERE prediction = 1.0 AND target = 1)::BIGINT AS tp,
         COUNT(*) FILTER (WHERE prediction = 1.0 AND target <> 1)::BIGINT AS fp,
         COUNT(*) FILTER (WHERE prediction <> 1.0 AND target = 1)::BIGINT AS fn,
         COUNT(*) FILTER (WHERE prediction <> 1.0 AND target <> 1)::BIGINT AS tn
  FROM scored GROUP BY model_id, n_features, "set"
),
points AS (
  SELECT model_id, n_features, "set", score,
         COUNT(*) FILTER (WHERE target = 1) AS p, COUNT(*) FILTER (WHERE target <> 1) AS n
  FROM scored WHERE NOT isnan(score) GROUP BY model_id, n_features, "set", score
),
running AS (
  SELECT *,
         CAST(SUM(p) OVER w AS DOUBLE) AS tp_at, CAST(SUM(n) OVER w AS DOUBLE) AS fp_at,
         CAST(SUM(p) OVER g AS DOUBLE) AS all_p, CAST(SUM(n) OVER g AS DOUBLE) AS all_n
  FROM points
  WINDOW w AS (PARTITION BY model_id, n_features, "set" ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY model_id, n_features, "set")
),
terms AS (
  SELECT *, tp_at / (tp_at + fp_at) AS prec,
         CASE WHEN (tp_at - p) + (fp_at - n) > 0 THEN (tp_at - p) / ((tp_at - p) + (fp_at - n))
              ELSE tp_at / (tp_at + fp_at) END AS prev_prec
  FROM running
),
areas AS (
  SELECT model_id, n_features, "set",
         CASE WHEN MAX(all_p) > 0 AND MAX(all_n) > 0
              THEN SUM(n * (tp_at - p / 2.0) / (all_p * all_n)) END AS area_under_roc,
         CASE WHEN MAX(all_p) > 0 THEN SUM(p / all_p * (prec + prev_prec) / 2.0) END AS area_under_pr
  FROM terms GROUP BY model_id, n_features, "set"
),
grouped AS (
  SELECT c.*, a.area_under_roc, a.area_under_pr
  FROM confusion c LEFT JOIN areas a USING (model_id, n_features, "set")
)
"""


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


ACCURACY_EXPR = _ratio("tp + tn", "tp + fp + fn + tn")
PRECISION_EXPR = _ratio("tp", "tp + fp")
RECALL_EXPR = _ratio("tp", "tp + fn")
F1_EXPR = _ratio("2 * tp", "2 * tp + fp + fn")

CONFUSION_COUNTS_SQL = f"WITH {PREDICTION_ROWS_CTE} SELECT model_id, n_features, \"set\", tp, fp, fn, tn FROM grouped"
ACCURACY_SQL = f"WITH {PREDICTION_ROWS_CTE} SELECT model_id, n_features, \"set\", {ACCURACY_EXPR} AS accuracy FROM grouped"
PRECISION_SQL = f"WITH {PREDICTION_ROWS_CTE} SELECT model_id, n_features, \"set\", {PRECISION_EXPR} AS precision FROM grouped"
RECALL_SQL = f"WITH {PREDICTION_ROWS_CTE} SELECT model_id, n_features, \"set\", {RECALL_EXPR} AS recall FROM grouped"
F1_SQL = f"WITH {PREDICTION_ROWS_CTE} SELECT model_id, n_features, \"set\", {F1_EXPR} AS f1 FROM grouped"
# Exact areas; the down-sampled areas equal them wherever a group has at most 1000 distinct scores.
AREA_UNDER_ROC_SQL = f"WITH {PREDICTION_ROWS_CTE} SELECT model_id, n_features, \"set\", area_under_roc FROM grouped"
AREA_UNDER_PR_SQL = f"WITH {PREDICTION_ROWS_CTE} SELECT model_id, n_features, \"set\", area_under_pr FROM grouped"
ALL_METRICS_SQL = f"""
WITH {PREDICTION_ROWS_CTE}
SELECT model_id, n_features, "set", metric, value FROM (
  SELECT model_id, n_features, "set", 'areaUnderROC' AS metric, area_under_roc AS value FROM grouped
  UNION ALL SELECT model_id, n_features, "set", 'areaUnderPR', area_under_pr FROM grouped
  UNION ALL SELECT model_id, n_features, "set", 'accuracy', {ACCURACY_EXPR} FROM grouped
  UNION ALL SELECT model_id, n_features, "set", 'precisionByLabel', {PRECISION_EXPR} FROM grouped
  UNION ALL SELECT model_id, n_features, "set", 'recallByLabel', {RECALL_EXPR} FROM grouped
  UNION ALL SELECT model_id, n_features, "set", 'fMeasureByLabel', {F1_EXPR} FROM grouped
)
"""

# ---------------------------------------------------------------- category codes and fills

def _string_pairs(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {c} AS value FROM {table}" for c in STRING_FEATURES)


FREQUENCY_INDEX_SQL = f"""
WITH {TAGGED_ROWS_CTE},
fit_pairs AS ({_string_pairs("clean WHERE report_dt <= DATE '2022-12-31'")}),
ranked AS (
  SELECT "column", value, (ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1)::INT AS idx
  FROM (SELECT "column", value, COUNT(*) AS n FROM fit_pairs WHERE value IS NOT NULL GROUP BY ALL)
),
sizes AS (SELECT "column", COUNT(*)::INT AS m FROM ranked GROUP BY ALL),
listed AS (
  SELECT DISTINCT "column", value FROM ({_string_pairs("clean")}) WHERE value IS NOT NULL
  UNION ALL SELECT * FROM (VALUES {", ".join(f"('{c}', NULL)" for c in STRING_FEATURES)}) v("column", value)
)
SELECT l."column", l.value,
       CASE WHEN l.value IS NULL OR r.idx IS NULL THEN COALESCE(s.m, 0) ELSE r.idx END::INT AS "index"
FROM listed l LEFT JOIN ranked r ON l."column" = r."column" AND l.value = r.value
LEFT JOIN sizes s ON l."column" = s."column"
"""

ORDINAL_CODES_SQL = f"""
WITH {TAGGED_ROWS_CTE},
fit_pairs AS ({_string_pairs("clean WHERE report_dt <= DATE '2022-12-31'")}),
ranked AS (
  SELECT "column", value, (ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY value) - 1)::INT AS code
  FROM (SELECT DISTINCT "column", value FROM fit_pairs WHERE value IS NOT NULL)
),
listed AS (
  SELECT DISTINCT "column", value FROM ({_string_pairs("clean")}) WHERE value IS NOT NULL
  UNION ALL SELECT * FROM (VALUES {", ".join(f"('{c}', NULL)" for c in STRING_FEATURES)}) v("column", value)
)
SELECT l."column", l.value,
       CASE WHEN l.value IS NULL THEN -2 WHEN r.code IS NULL THEN -1 ELSE r.code END::INT AS code
FROM listed l LEFT JOIN ranked r ON l."column" = r."column" AND l.value = r.value
"""


def _as_number(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _exact_median(c: str, rows: str) -> str:
    return f"(SELECT COALESCE(median({_as_number(c)}), 0.0) FROM {rows})"


EXACT_MEDIAN_FILLS_SQL = f"""
WITH {TAGGED_ROWS_CTE}
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", "
    f"{_exact_median(c, 'clean WHERE report_dt <= DATE ' + chr(39) + '2022-12-31' + chr(39))} AS fill_value, "
    f"(SELECT COUNT(*) FILTER (WHERE {c} IS NULL OR isnan({c}))::BIGINT FROM clean) AS missing_rows"
    for c in MEDIAN_FEATURES)

ASSEMBLED_FEATURES_SQL = f"""
WITH {TAGGED_ROWS_CTE}
SELECT epk_id, report_dt,
       [COALESCE({_as_number('income_amt')}, {_exact_median('income_amt', 'clean WHERE report_dt <= DATE ' + chr(39) + '2022-12-31' + chr(39))}),
        CAST(COALESCE(card_txn_qty, 0) AS DOUBLE),
        CAST(COALESCE(payroll_nflag, 0) AS DOUBLE)] AS features
FROM clean
"""

STRING_BINS_SQL = f"""
WITH {TAGGED_ROWS_CTE}
SELECT "column", COUNT(DISTINCT value)::BIGINT AS distinct_values,
       (COUNT(DISTINCT value) + 1)::BIGINT AS needed_bins, COUNT(DISTINCT value) + 1 <= 128 AS ok
FROM ({_string_pairs("clean")}) GROUP BY "column"
"""

# ---------------------------------------------------------------- schema

CANDIDATE_COLUMNS_SQL = """
SELECT column_name AS feature,
       (ROW_NUMBER() OVER (ORDER BY ordinal_position))::INT AS position,
       CASE WHEN data_type = 'VARCHAR' THEN 'string' ELSE 'numeric' END AS kind
FROM information_schema.columns
WHERE table_name = 'feature_snapshots' AND column_name NOT IN ('epk_id', 'report_dt', 'target')
"""

COLUMN_ROUTES_SQL = """
SELECT column_name AS feature,
       CASE WHEN data_type = 'VARCHAR' THEN 'ordinal'
            WHEN contains(column_name, '_nflag') THEN 'passthrough'
            WHEN contains(column_name, '_amt') OR contains(column_name, '_nv')
                 OR contains(column_name, '_rate') THEN 'median'
            WHEN contains(column_name, '_qty') THEN 'zero'
            ELSE 'dropped' END AS treatment
FROM information_schema.columns
WHERE table_name = 'feature_snapshots' AND column_name NOT IN ('epk_id', 'report_dt', 'target')
"""

# ---------------------------------------------------------------- split sizes and weights

CLASS_TOTALS_CTE = f"""
{TAGGED_ROWS_CTE},
class_totals AS (SELECT target, COUNT(*) AS n FROM clean GROUP BY target)
"""

TILE_SIZES_SQL = f"""
WITH {CLASS_TOTALS_CTE}
SELECT target, t.tile::INT AS tile, (n // 5 + CASE WHEN t.tile <= n % 5 THEN 1 ELSE 0 END)::BIGINT AS rows
FROM class_totals, (SELECT UNNEST(range(1, 6)) AS tile) t
ORDER BY target, tile
"""

TRAIN_CLASS_WEIGHTS_SQL = f"""
WITH {CLASS_TOTALS_CTE},
train AS (SELECT target, n - (n // 5 + CASE WHEN n % 5 > 0 THEN 1 ELSE 0 END) AS rows FROM class_totals)
SELECT target, rows::BIGINT AS rows, CAST(SUM(rows) OVER () AS DOUBLE) / (2.0::DOUBLE * rows) AS weight
FROM train ORDER BY target
"""

FOLD_CLASS_WEIGHTS_SQL = f"""
WITH {CLASS_TOTALS_CTE},
sizes AS (
  SELECT f.fold::INT AS fold, target, n, n // 5 + CASE WHEN f.fold < n % 5 THEN 1 ELSE 0 END AS inside
  FROM class_totals, (SELECT UNNEST(range(0, 5)) AS fold) f
),
outside AS (SELECT fold, target, n - inside AS rows, SUM(n - inside) OVER (PARTITION BY fold) AS m FROM sizes)
SELECT fold, target, rows::BIGINT AS rows, CAST(m AS DOUBLE) / (2.0::DOUBLE * rows) AS weight
FROM outside ORDER BY fold, target
"""

NO_OVERLAP_SQL = "SELECT CAST(0 AS BIGINT) AS overlap"

# ---------------------------------------------------------------- logs of runs

LOGGED_ROUNDS_CTE = """
rounds AS (
  SELECT run_id, "round", feature, ANY_VALUE(importance) AS importance
  FROM importance_log GROUP BY run_id, "round", feature
),
ranked AS (
  SELECT *, COUNT(*) OVER r AS n,
         ROW_NUMBER() OVER (PARTITION BY run_id, "round" ORDER BY importance, feature) AS asc_rank,
         ROW_NUMBER() OVER (PARTITION BY run_id, "round" ORDER BY importance DESC, feature) AS desc_rank
  FROM rounds WINDOW r AS (PARTITION BY run_id, "round")
),
located AS (SELECT *, (n - 1) * 0.2::DOUBLE AS h, FLOOR((n - 1) * 0.2::DOUBLE) AS lo FROM ranked),
bounded AS (
  SELECT *,
         MAX(CASE WHEN asc_rank = lo + 1 THEN importance END) OVER r AS v_lo,
         MAX(CASE WHEN asc_rank = lo + 2 THEN importance END) OVER r AS v_hi
  FROM located WINDOW r AS (PARTITION BY run_id, "round")
),
cut AS (
  SELECT *, CASE WHEN h - lo = 0 THEN v_lo ELSE v_lo + (h - lo) * (COALESCE(v_hi, v_lo) - v_lo) END AS threshold
  FROM bounded
),
stepped AS (
  SELECT *, COUNT(*) FILTER (WHERE importance > threshold) OVER (PARTITION BY run_id, "round") AS survivors
  FROM cut
)
"""

QUANTILE_SURVIVORS_SQL = f"""
WITH {LOGGED_ROUNDS_CTE}
SELECT run_id, "round", feature, importance, threshold FROM cut WHERE importance > threshold
"""

TOP_THREE_SQL = f"""
WITH {LOGGED_ROUNDS_CTE}
SELECT run_id, "round", feature, importance, (LEAST(n, 3) - desc_rank + 1)::INT AS position
FROM ranked WHERE desc_rank <= 3
"""

ELIMINATION_STEP_SQL = f"""
WITH {LOGGED_ROUNDS_CTE},
branched AS (
  SELECT *, (CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.2::DOUBLE) > 3.0 AND survivors >= 3) AS use_cut FROM stepped
)
SELECT run_id, "round", feature, CASE WHEN use_cut THEN 'quantile' ELSE 'top_k' END AS branch
FROM branched
WHERE n > 3 AND ((use_cut AND importance > threshold) OR (NOT use_cut AND desc_rank <= 3))
"""

LAST_ROUND_RANKS_SQL = f"""
WITH {LOGGED_ROUNDS_CTE},
last AS (SELECT *, MAX("round") OVER (PARTITION BY run_id) AS last_round FROM ranked)
SELECT run_id, "round", feature, importance, desc_rank::INT AS rank FROM last WHERE "round" = last_round
"""

BEST_ROUND_SQL = """
WITH best AS (
  SELECT run_id, n_features, test_areaUnderROC FROM round_metrics
  WHERE test_areaUnderROC IS NOT NULL AND NOT isnan(test_areaUnderROC)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY test_areaUnderROC DESC, n_features) = 1
),
logged AS (
  SELECT run_id, n_features, "round", feature, ANY_VALUE(importance) AS importance
  FROM importance_log GROUP BY run_id, n_features, "round", feature
  QUALIFY "round" = MAX("round") OVER (PARTITION BY run_id, n_features)
)
SELECT run_id, n_features, test_areaUnderROC, feature, importance,
       ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY importance DESC, feature)::INT AS rank
FROM best JOIN logged USING (run_id, n_features)
"""

IMPORTANCE_HISTORY_SQL = """
WITH rounds AS (
  SELECT run_id, "round", feature, ANY_VALUE(importance) AS importance
  FROM importance_log GROUP BY run_id, "round", feature
),
runs AS (SELECT run_id, MAX("round") + 1 AS r FROM rounds GROUP BY run_id),
features AS (SELECT DISTINCT run_id, feature FROM rounds),
grid AS (SELECT f.run_id, f.feature, UNNEST(range(0, runs.r)) AS i FROM features f JOIN runs USING (run_id))
SELECT g.run_id, g.feature, list(CAST(x.importance AS DOUBLE) ORDER BY g.i) AS importances
FROM grid g LEFT JOIN rounds x ON x.run_id = g.run_id AND x.feature = g.feature AND x."round" = g.i
GROUP BY g.run_id, g.feature
"""

_SETS = ("train", "test")
_METRICS = ("areaUnderROC", "areaUnderPR", "accuracy", "precisionByLabel", "recallByLabel",
            "fMeasureByLabel")

METRIC_ROWS_SQL = (
    "WITH r AS (SELECT DISTINCT ON (run_id, n_features) * FROM round_metrics) "
    + " UNION ALL ".join(
        f"SELECT run_id, n_features, '{s}' AS \"set\", '{m}' AS metric, CAST({s}_{m} AS DOUBLE) AS value FROM r"
        for s in _SETS for m in _METRICS)
)

METRIC_REPORT_SQL = (
    "WITH r AS (SELECT DISTINCT ON (run_id, n_features) * FROM round_metrics) "
    + " UNION ALL ".join(
        f"SELECT n_features, '{s}' AS \"set\", '{m}' AS metric, CAST({s}_{m} AS DOUBLE) AS value FROM r"
        for s in _SETS for m in _METRICS)
)

CANDIDATE_MEANS_CTE = """
folds AS (
  SELECT run_id, step, feature, fold, ANY_VALUE(f1) AS f1
  FROM candidate_scores GROUP BY run_id, step, feature, fold
),
means AS (
  SELECT run_id, step, feature, COUNT(*)::INT AS folds, AVG(f1) AS score
  FROM folds GROUP BY run_id, step, feature
),
best AS (
  SELECT *, MAX(score) FILTER (WHERE NOT isnan(score)) OVER (PARTITION BY run_id, step) AS top
  FROM means
),
picks AS (
  SELECT run_id, step, MIN(feature) AS feature, arg_min(score, feature) AS score
  FROM best WHERE NOT isnan(score) AND score >= top - 1e-12 GROUP BY run_id, step
)
"""

MEAN_FOLD_F1_SQL = f"WITH {CANDIDATE_MEANS_CTE} SELECT run_id, step, feature, folds, score FROM means"
STEP_PICKS_SQL = f"WITH {CANDIDATE_MEANS_CTE} SELECT run_id, step, feature, score FROM picks"
PICK_HISTORY_SQL = f"""
WITH RECURSIVE {CANDIDATE_MEANS_CTE},
steps AS (
  SELECT run_id, step, LIST({{'feature': feature, 'score': score}}) AS scored,
         ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY step) AS place
  FROM means WHERE NOT isnan(score) GROUP BY run_id, step
),
walk AS (
  SELECT DISTINCT run_id, 0::BIGINT AS place, NULL::INT AS step, NULL::VARCHAR AS feature, NULL::DOUBLE AS f1,
         []::VARCHAR[] AS picked
  FROM steps
  UNION ALL
  SELECT run_id, place, step, pick.feature, pick.score,
         CASE WHEN pick IS NULL THEN picked ELSE list_append(picked, pick.feature) END
  FROM (
    SELECT run_id, place, step, picked,
           list_sort([c for c in unpicked if c.score >= list_max([d.score for d in unpicked]) - 1e-12])[1] AS pick
    FROM (
      SELECT s.run_id, s.place, s.step, w.picked, [c for c in s.scored if NOT list_contains(w.picked, c.feature)] AS unpicked
      FROM walk w JOIN steps s ON s.run_id = w.run_id AND s.place = w.place + 1
    )
  )
)
SELECT run_id, step, feature, f1 FROM walk WHERE feature IS NOT NULL
"""

# ---------------------------------------------------------------- model-free forward search

FORWARD_BY_CORRELATION_SQL = f"""
WITH {TAGGED_ROWS_CTE},
stats AS (
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, COALESCE(ROUND(ABS("
    f"CASE WHEN STDDEV_SAMP(x) = 0 THEN NULL ELSE CORR(x, CAST(target AS DOUBLE)) END), 6), 0.0) AS statistic "
    f"FROM (SELECT target, COALESCE({_as_number(c)}, {_exact_median(c, 'clean')}) AS x FROM clean)"
    for c in NUMERIC_FEATURES) + """
),
ordered AS (SELECT *, ROW_NUMBER() OVER (ORDER BY statistic DESC, feature) AS step FROM stats)
SELECT step::INT AS step, feature,
       SUM(statistic) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / step AS score
FROM ordered WHERE step <= 4
"""
