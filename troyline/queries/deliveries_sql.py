"""DuckDB reference queries for the exact results of ``deliveries``."""

from troyline.domain import SLOTS
from troyline.queries.inputs_sql import (
    DELIVERIES,
    LATEST_DELIVERIES,
    STORED_VALUES,
    NON_NULL_DELIVERIES,
    days,
)

_LOG_CALENDAR = f"""(
    SELECT series_id, {days("DATE '2002-05-01'", "DATE '2003-04-30'")} AS obs_date
    FROM (SELECT DISTINCT series_id FROM {DELIVERIES}))"""

LATEST_OBSERVATIONS = f"""
SELECT series_id, obs_date, n.obs_id, n.fetched_at, n.obs_value, min(d.fetched_at) AS first_fetched_at,
       count(DISTINCT d.obs_id) AS deliveries, count(DISTINCT d.obs_value) AS distinct_values
FROM {LATEST_DELIVERIES} n JOIN {DELIVERIES} d USING (series_id, obs_date) GROUP BY ALL
"""

UPSERTED_HISTORY = f"""
SELECT series_id, obs_date, CASE WHEN obs_id IS NULL THEN h.obs_value ELSE n.obs_value END AS obs_value,
       h.obs_value AS old_value,
       CASE WHEN obs_id IS NULL THEN 'kept' WHEN h.series_id IS NULL THEN 'inserted'
            WHEN h.obs_value IS DISTINCT FROM n.obs_value THEN 'updated' ELSE 'confirmed' END AS change_type
FROM {STORED_VALUES} h FULL JOIN {LATEST_DELIVERIES} n USING (series_id, obs_date)
"""

REVISIONS = f"""
SELECT *, new_value - old_value AS delta, (fetched_at::DATE - obs_date)::INT AS age_days
FROM (
    SELECT obs_id, series_id, obs_date, fetched_at,
           lag(obs_value) OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at, obs_id) AS old_value,
           obs_value AS new_value
    FROM {NON_NULL_DELIVERIES})
WHERE new_value <> old_value
"""

LOOKBACK_COVERAGE = f"""
SELECT series_id, lookback_rows, count(obs_id) AS revisions, count(DISTINCT obs_date) AS revised_dates,
       count(*) FILTER (age_days > lookback_rows) AS beyond_lookback, max(age_days) AS max_age_days,
       avg((age_days <= lookback_rows)::INT) AS covered_share
FROM series_manifest LEFT JOIN ({REVISIONS}) USING (series_id) WHERE lookback_rows IS NOT NULL GROUP BY ALL
"""

REVISION_IMPACT = f"""
SELECT panel_id, fetched_at::DATE AS revised_on, count(DISTINCT slot) AS revised_slots, count(*) AS revisions,
       min(obs_date) AS rebuild_from
FROM panel_members JOIN ({REVISIONS}) USING (series_id) WHERE slot IN {SLOTS} GROUP BY ALL
"""

VALUES_ON_CALENDAR = f"""
SELECT series_id, obs_date, obs_value, c.series_id IS NOT NULL AS in_calendar, obs_id IS NOT NULL AS observed,
       (isodow(obs_date) - 1)::INT AS weekday_no, isodow(obs_date) > 5 AS is_weekend
FROM {_LOG_CALENDAR} c FULL JOIN {LATEST_DELIVERIES} USING (series_id, obs_date)
"""

DAILY_VALUES = f"""
WITH calendar AS (
    SELECT series_id, {days("greatest(min(obs_date), DATE '2000-01-01')", "DATE '2003-04-30'")} AS obs_date
    FROM {DELIVERIES} GROUP BY series_id)
SELECT c.series_id, c.obs_date, obs_value, n.obs_date AS source_date, (c.obs_date - n.obs_date)::INT AS age_days
FROM calendar c ASOF LEFT JOIN (SELECT * FROM {LATEST_DELIVERIES} WHERE obs_value IS NOT NULL) n
  ON n.series_id = c.series_id AND c.obs_date >= n.obs_date
"""

VALUES_AS_KNOWN = f"""
WITH known AS (
    SELECT c.series_id, c.obs_date AS known_on,
           max({{'obs_date': d.obs_date, 'fetched_at': fetched_at, 'obs_id': obs_id, 'obs_value': obs_value}}) AS best
    FROM {_LOG_CALENDAR} c JOIN {NON_NULL_DELIVERIES} d
      ON d.series_id = c.series_id AND greatest(d.obs_date, fetched_at::DATE) <= c.obs_date
    GROUP BY ALL)
SELECT series_id, known_on, best.obs_date AS source_date, best.obs_value, (known_on - best.obs_date)::INT AS age_days
FROM known
"""
