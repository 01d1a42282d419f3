"""DuckDB reference SQL for the ``features`` queries that have exact results."""

from troyline.domain import FEATURES
from troyline.queries.inputs_sql import DATASETS

_FEATURES = ", ".join(FEATURES)

SPLIT_ROWS = f"""(
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY obs_date) - 1 AS row_no,
           CASE WHEN row_number() OVER (PARTITION BY dataset_id ORDER BY obs_date DESC) <= 300
                THEN 'test' ELSE 'train' END AS split
    FROM {DATASETS} WHERE gold_open IS NOT NULL)"""

FEATURE_VALUES = f"""(
    SELECT dataset_id, obs_date, split, gold_open, unnest({list(FEATURES)}) AS feature, unnest([{_FEATURES}]) AS value
    FROM {SPLIT_ROWS})"""

# Training and validation rows for folds 1 to 11, with the holdout split as fold 12.
_FOLD_ROWS = f"""(
    WITH split_rows AS {SPLIT_ROWS},
    folds AS (
        SELECT dataset_id, count(*) AS n, count(*) // 12 AS m, unnest(range(1, 13))::INT AS fold
        FROM split_rows WHERE split = 'train' GROUP BY dataset_id HAVING count(*) >= 12)
    SELECT r.*, fold, CASE WHEN row_no < n - (12 - fold) * m THEN 'train' ELSE 'validation' END AS phase
    FROM split_rows r JOIN folds USING (dataset_id) WHERE fold = 12 OR row_no < n - (11 - fold) * m)"""

HOLDOUT_SPLIT = f"""
SELECT dataset_id, obs_date, row_no, split, [{_FEATURES}] AS features, gold_open AS label
FROM {SPLIT_ROWS} WHERE list_count([{_FEATURES}]) = 12
"""

FEATURE_MOMENTS = f"""
SELECT *, CASE WHEN std_value = 0 THEN 1 ELSE std_value END AS divisor
FROM (
    SELECT dataset_id, feature, count(value) AS value_count, count(*) - count(value) AS null_count,
           favg(value) AS mean_value, CASE WHEN count(DISTINCT value) = 1 THEN 0 ELSE stddev_pop(value) END AS std_value
    FROM {FEATURE_VALUES} WHERE split = 'train' GROUP BY ALL)
"""

_SCALED = ", ".join(
    f"max((value - mean_value) / divisor) FILTER (feature = '{name}') AS {name}"
    for name in FEATURES
)

STANDARDIZED_ROWS = f"""
SELECT dataset_id, obs_date, split, {_SCALED}, gold_open
FROM {FEATURE_VALUES} JOIN ({FEATURE_MOMENTS}) USING (dataset_id, feature) GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH known AS (SELECT * FROM {FEATURE_VALUES} WHERE value IS NOT NULL),
train AS (
    SELECT dataset_id, feature, min(value) AS train_min, max(value) AS train_max, favg(value) AS mean,
           stddev_pop(value) AS deviation
    FROM known WHERE split = 'train' GROUP BY ALL)
SELECT dataset_id, feature, train_min, train_max, avg((value <= train_min OR value >= train_max)::INT) AS outside_share,
       CASE WHEN train_min < train_max THEN favg((value - mean) / deviation) END AS mean_shift
FROM known JOIN train USING (dataset_id, feature) WHERE split = 'test'
GROUP BY dataset_id, feature, train_min, train_max
"""

LAGGED_FEATURES = f"""
SELECT dataset_id, today.obs_date, previous.obs_date AS feature_date,
       {", ".join(f"previous.{name}" for name in FEATURES)}, previous.gold_open AS previous_gold_open, today.gold_open
FROM {SPLIT_ROWS} today
JOIN (SELECT * REPLACE (row_no + 1 AS row_no) FROM {SPLIT_ROWS}) previous USING (dataset_id, row_no)
"""

FOLD_MEMBERSHIP = f"SELECT dataset_id, fold, obs_date, phase, row_no, gold_open FROM {_FOLD_ROWS} WHERE fold <= 11"

SPLIT_BOUNDS = f"""
WITH fold_rows AS {_FOLD_ROWS},
train AS (
    SELECT dataset_id, fold, count(*) AS train_rows, min(obs_date) AS train_first, max(obs_date) AS train_last,
           min(gold_open) AS min_range, max(gold_open) AS max_range
    FROM fold_rows WHERE phase = 'train' GROUP BY ALL)
SELECT dataset_id, fold, train_rows, train_first, train_last, count(*) AS validation_rows,
       min(obs_date) AS validation_first, max(obs_date) AS validation_last, min_range, max_range,
       count(*) FILTER (gold_open <= min_range OR gold_open >= max_range) AS outside_rows
FROM fold_rows JOIN train USING (dataset_id, fold) WHERE phase = 'validation' GROUP BY ALL
"""

FALLBACK_ERRORS = f"""
WITH errors AS (
    SELECT dataset_id, fold, phase, gold_open - gold_ema_30 AS same_day, gold_open - lag(gold_ema_30) OVER w AS lagged,
           gold_open - lag(gold_open) OVER w AS no_change
    FROM {_FOLD_ROWS} WHERE fold <= 11 WINDOW w AS (PARTITION BY dataset_id, fold ORDER BY obs_date))
SELECT dataset_id, fold, count(*) FILTER (is_scored) AS scored_rows,
       sqrt(avg(same_day ** 2) FILTER (is_scored)) AS ema_rmse,
       sqrt(avg(lagged ** 2) FILTER (is_scored)) AS lagged_ema_rmse,
       sqrt(avg(no_change ** 2) FILTER (is_scored)) AS no_change_rmse
FROM (SELECT *, same_day + lagged + no_change IS NOT NULL AS is_scored FROM errors WHERE phase = 'validation')
GROUP BY ALL
"""


def _build_candidates_sql(stage: int, *params: str) -> str:
    """Build SQL for one stage's candidates, decoding each candidate number as a mixed-radix index into the grid."""
    non_null_lists = ", ".join(
        f"[x FOR x IN {name} IF x IS NOT NULL] AS {name}" for name in params
    )
    strides = [
        " * ".join(["1", *(f"len({name})" for name in params[start:])])
        for start in range(len(params) + 1)
    ]
    exprs = [
        f"{name}[1 + i // ({stride}) % len({name})] AS {name}"
        for name, stride in zip(params, strides[1:])
    ]
    return f"""
    SELECT dataset_id, {stage} AS stage, i + 1 AS candidate_no, {", ".join(exprs)}
    FROM (SELECT *, unnest(range({strides[0]})) AS i FROM (SELECT dataset_id, {non_null_lists} FROM search_grids))"""


_TREE_CANDIDATES = _build_candidates_sql(
    1, "learning_rate", "max_depth", "n_estimators"
)

_REGULARIZATION_CANDIDATES = _build_candidates_sql(
    2,
    "colsample_bylevel",
    "colsample_bytree",
    "gamma",
    "min_child_weight",
    "reg_alpha",
    "reg_lambda",
    "subsample",
)

SEARCH_CANDIDATES = f"""
SELECT dataset_id, stage, candidate_no, max_depth, learning_rate, n_estimators, min_child_weight, subsample,
       colsample_bytree, colsample_bylevel, reg_alpha, reg_lambda, gamma
FROM ({_TREE_CANDIDATES} UNION ALL BY NAME {_REGULARIZATION_CANDIDATES})
"""
