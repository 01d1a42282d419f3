"""DuckDB reference SQL for the final results of the ``streams`` jobs that do not require model training."""

from troyline.domain import SLOTS
from troyline.queries.inputs_sql import (
    CHECKED_PAYLOADS,
    IS_LATEST_DELIVERY,
    IS_LATEST_ENTRY,
    LATEST_DELIVERIES,
    STORED_VALUES,
    NON_NULL_DELIVERIES,
    days,
)

REFRESHED_DAILY_VALUES = f"""
WITH merged AS (
    SELECT series_id, obs_date, CASE WHEN obs_id IS NULL THEN h.obs_value ELSE n.obs_value END AS obs_value
    FROM {STORED_VALUES} h FULL JOIN {LATEST_DELIVERIES} n USING (series_id, obs_date)),
calendar AS (
    SELECT series_id, {days("min(obs_date)", "least(max(obs_date), DATE '2003-04-30')")} AS obs_date
    FROM merged GROUP BY series_id)
SELECT c.series_id, c.obs_date, obs_value, coalesce(m.obs_date < c.obs_date, false) AS is_filled
FROM calendar c ASOF LEFT JOIN (SELECT * FROM merged WHERE obs_value IS NOT NULL) m
  ON m.series_id = c.series_id AND c.obs_date >= m.obs_date
"""

CURRENT_VALUES = f"""
SELECT series_id, obs_date, obs_value, fetched_at, (DATE '2003-04-30' - obs_date)::INT AS age_days,
       age_days > lookback_rows AS is_stale
FROM {NON_NULL_DELIVERIES} LEFT JOIN series_manifest USING (series_id) WHERE obs_date <= DATE '2003-04-30'
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC, fetched_at DESC, obs_id DESC) = 1
"""

AVERAGES_AND_RANGES = f"""
WITH newest AS (SELECT * FROM {NON_NULL_DELIVERIES} QUALIFY {IS_LATEST_DELIVERY}),
calendar AS (
    SELECT series_id, min(obs_date) AS first_date, max(obs_date) AS last_date,
           {days("min(obs_date)", "max(obs_date)")} AS day
    FROM newest GROUP BY series_id)
SELECT c.series_id, first_date, last_date, weighted_avg(obs_value, pow(29 / 31, last_date - day)) AS ema_30,
       min(obs_value) AS min_range, max(obs_value) AS max_range
FROM calendar c ASOF JOIN newest n ON n.series_id = c.series_id AND day >= obs_date
GROUP BY c.series_id, first_date, last_date
"""

INGESTED_VALUES = f"""
WITH {CHECKED_PAYLOADS}
SELECT series_id, obs_date, obs_value, payload_id, fetched_at FROM entries QUALIFY {IS_LATEST_ENTRY}
"""

SOURCE_HEALTH = f"""
WITH {CHECKED_PAYLOADS}
SELECT provider, fetched_at::DATE AS fetch_date, count(*) AS payloads, count(fetch_error) AS request_errors,
       count(*) FILTER (fetch_error IS NULL AND verdict <> 'ok') AS bad_bodies,
       count(DISTINCT series_id) AS series_asked,
       count(DISTINCT series_id) - count(DISTINCT series_id) FILTER (verdict = 'ok') AS series_failed
FROM checked WHERE provider IS NOT NULL GROUP BY ALL
"""

PANEL_READINESS = f"""
WITH {CHECKED_PAYLOADS},
slots AS (SELECT *, count(*) OVER (PARTITION BY panel_id) AS members FROM panel_members WHERE slot IN {SLOTS}),
arrivals AS (
    SELECT panel_id, batch_id, slot, members, min(fetched_at) AS arrived_at
    FROM slots JOIN checked USING (series_id) WHERE verdict = 'ok' GROUP BY ALL)
SELECT panel_id, batch_id, members, count(*) AS arrived, count(*) = members AS is_ready,
       CASE WHEN count(*) = members THEN max(arrived_at) END AS ready_at
FROM arrivals GROUP BY panel_id, batch_id, members
"""

SEARCH_LEADERBOARD = """
WITH folds AS (
    SELECT search_id, candidate_no, fold, count(*) AS size, max(obs_date) AS last_date,
           sqrt(avg((actual - predicted) ** 2)) AS rmse
    FROM (SELECT DISTINCT * FROM fold_predictions WHERE isfinite(actual) AND isfinite(predicted)) GROUP BY ALL),
candidates AS (
    SELECT search_id, candidate_no, sum(size)::BIGINT AS scored_rows, count(*) AS scored_folds,
           max(last_date) AS last_date, avg(rmse) AS mean_rmse
    FROM folds GROUP BY ALL)
SELECT *, row_number() OVER (
    PARTITION BY search_id ORDER BY scored_folds DESC, round(mean_rmse, 9), candidate_no)::INT AS place
FROM candidates
"""
