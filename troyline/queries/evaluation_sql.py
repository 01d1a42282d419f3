"""DuckDB reference queries for the exact results of ``evaluation``."""

from troyline.queries.inputs_sql import (
    DATASETS,
    finite_or_null_sql,
    deduplicate_lines_sql,
)

RUNS = deduplicate_lines_sql(
    "run_predictions",
    "run_id",
    "is_test, " + finite_or_null_sql("actual", "predicted", "ema_30"),
)

_RUNS_WITH_RANGE = f"""(
    SELECT * FROM {RUNS} LEFT JOIN (
        SELECT run_id, min(actual) AS min_range, max(actual) AS max_range FROM {RUNS} WHERE NOT is_test GROUP BY ALL
    ) USING (run_id))"""

_GUARDED_RUNS = f"""(
    SELECT *, (min_range < actual AND actual < max_range) IS NOT TRUE AS outside_range,
           CASE WHEN outside_range THEN ema_30 ELSE predicted END AS estimate, actual - estimate AS error
    FROM {_RUNS_WITH_RANGE} WHERE is_test)"""

_ESTIMATES = f"""(
    SELECT DISTINCT search_id, candidate_no, fold, obs_date, {finite_or_null_sql("actual", "predicted")} FROM fold_predictions)"""

GUARDED_HOLDOUT = f"""
SELECT run_id, obs_date, actual, min_range, max_range, outside_range, estimate, error FROM {_GUARDED_RUNS}
"""

GUARDED_FORECASTS = f"""
SELECT run_id, obs_date, actual, previous_actual,
       (min_range < previous_actual AND previous_actual < max_range) IS NOT TRUE AS outside_range,
       CASE WHEN outside_range THEN previous_ema ELSE predicted END AS estimate, actual - estimate AS error
FROM (
    SELECT *, lag(actual) OVER w AS previous_actual, lag(ema_30) OVER w AS previous_ema FROM {_RUNS_WITH_RANGE}
    WINDOW w AS (PARTITION BY run_id ORDER BY obs_date))
WHERE is_test
"""

HOLDOUT_ERRORS = f"""
SELECT run_id, count(*) AS test_rows, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) FILTER (outside_range) AS outside_rows, count(error + predicted) AS scored_rows,
       sqrt(avg((actual - predicted) ** 2) FILTER (error IS NOT NULL)) AS raw_rmse,
       sqrt(avg(error ** 2) FILTER (predicted IS NOT NULL)) AS corrected_rmse
FROM {_GUARDED_RUNS} GROUP BY ALL
"""

MONTHLY_ERRORS = f"""
SELECT run_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS scored_rows,
       count(*) FILTER (outside_range) AS outside_rows, avg(actual) AS mean_actual, avg(estimate) AS mean_estimate,
       avg(error) AS mean_error, sqrt(avg(error ** 2)) AS rmse
FROM {_GUARDED_RUNS} WHERE error IS NOT NULL GROUP BY ALL
"""

LARGEST_ERRORS = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY abs(error) DESC, obs_date)::INT AS error_rank,
       obs_date, actual, estimate, error, outside_range
FROM {_GUARDED_RUNS} WHERE error IS NOT NULL QUALIFY error_rank <= 10
"""

PUBLISHED_INVENTORY = f"""
SELECT table_name, owner_id, count(*) AS row_count, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) - count(target) AS null_targets, max(abs(error)) AS max_abs_error
FROM (
    SELECT 'results' AS table_name, run_id AS owner_id, obs_date, actual AS target, error FROM {_GUARDED_RUNS}
    UNION ALL SELECT 'model_dataset', dataset_id, obs_date, gold_open, NULL FROM {DATASETS})
GROUP BY ALL
"""

FOLD_ERRORS = f"""
SELECT search_id, candidate_no, fold, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(actual - predicted) AS scored_rows, count(*) - count(actual - predicted) AS skipped_rows,
       sqrt(avg((actual - predicted) ** 2)) AS rmse, round_even(rmse, 3) AS rmse_rounded
FROM {_ESTIMATES} GROUP BY search_id, candidate_no, fold
"""

CANDIDATE_ERRORS = f"""
SELECT search_id, candidate_no, count(rmse) AS scored_folds, avg(rmse) AS mean_rmse,
       pooled_rmse, max(rmse) AS worst_rmse
FROM ({FOLD_ERRORS}) JOIN (
    SELECT search_id, candidate_no, sqrt(avg((actual - predicted) ** 2)) AS pooled_rmse FROM {_ESTIMATES} GROUP BY ALL
) USING (search_id, candidate_no) GROUP BY ALL
"""

SEARCH_WINNERS = f"""
SELECT search_id, count(*) AS candidates, count(*) FILTER (scored_folds = folds) AS complete_candidates,
       first(candidate_no ORDER BY round(mean_rmse, 9), candidate_no) FILTER (scored_folds = folds)
           AS best_candidate_no,
       first(mean_rmse ORDER BY round(mean_rmse, 9), candidate_no) FILTER (scored_folds = folds) AS best_rmse
FROM ({CANDIDATE_ERRORS})
JOIN (SELECT search_id, count(DISTINCT fold) AS folds FROM fold_predictions GROUP BY ALL) USING (search_id)
GROUP BY search_id
"""
