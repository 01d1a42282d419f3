"""DuckDB reference SQL for the ``history`` queries."""

from troyline.domain import BAR_COLUMNS
from troyline.queries.inputs_sql import (
    STORED_BARS,
    STORED_VALUES,
    days,
    finite_or_null_sql,
    with_ewma,
)

DUPLICATE_FLAGS = f"""
SELECT *, count(*) OVER w > 1 AS is_duplicate, line_no = max(line_no) OVER w AS is_kept,
       count(DISTINCT coalesce(obs_value, 'infinity')) OVER w > 1 AS is_conflict
FROM (SELECT series_id, line_no, obs_date, {finite_or_null_sql("obs_value")} FROM staged_values)
WINDOW w AS (PARTITION BY series_id, obs_date)
"""

HISTORY_AUDIT = """
WITH lines AS (
    SELECT series_id, true AS is_bars, line_no, obs_date, open_price AS value FROM staged_bars
    UNION ALL SELECT series_id, false, line_no, obs_date, obs_value FROM staged_values),
marked AS (SELECT *, line_no = max(line_no) OVER (PARTITION BY series_id, is_bars, obs_date) AS counts FROM lines),
audited AS (
    SELECT m.series_id, count(obs_date) AS stored_rows, count(*) FILTER (NOT counts) AS surplus_rows,
           min(obs_date) AS first_date, max(obs_date) AS last_date,
           coalesce(max(obs_date) - min(obs_date) + 1 - count(DISTINCT obs_date), 0) AS missing_days,
           count(*) FILTER (counts AND NOT coalesce(isfinite(value), false)) AS null_dates,
           (DATE '2002-04-25' - max(obs_date))::INT AS days_behind
    FROM series_manifest m LEFT JOIN marked l ON l.series_id = m.series_id AND is_bars = (kind = 'bars')
    GROUP BY m.series_id)
SELECT *, stored_rows > 0 AND surplus_rows + missing_days + null_dates = 0 AND days_behind <= 0 AS is_sound FROM audited
"""

BAR_FAULTS = f"""
WITH checked AS (
    SELECT series_id, obs_date, list_count([{", ".join(BAR_COLUMNS)}]) < 6 AS incomplete,
           high_price < low_price AS high_below_low,
           open_price < low_price OR open_price > high_price AS open_outside_range,
           close_price < low_price OR close_price > high_price AS close_outside_range,
           abs(high_price - low_price - high_low) > 1e-9 * abs(high_price) AS spread_differs,
           volume < 0 AS negative_volume
    FROM {STORED_BARS})
SELECT series_id, count(*) AS bars, count(nullif(COLUMNS(* EXCLUDE (series_id, obs_date)), false)),
       max(obs_date) FILTER (incomplete OR high_below_low OR open_outside_range OR close_outside_range
                             OR spread_differs OR negative_volume) AS last_fault_date
FROM checked GROUP BY series_id
"""

HISTORY_GAPS = f"""
WITH stored AS {STORED_VALUES},
calendar AS (
    SELECT series_id, {days("min(obs_date)", "max(obs_date)")} AS obs_date
    FROM stored WHERE obs_value IS NOT NULL GROUP BY series_id),
bad AS (
    SELECT series_id, obs_date, s.series_id IS NOT NULL AS has_row,
           obs_date - row_number() OVER (PARTITION BY series_id ORDER BY obs_date)::INT AS island
    FROM calendar LEFT JOIN stored s USING (series_id, obs_date) WHERE obs_value IS NULL),
gaps AS (
    SELECT series_id, min(obs_date) AS gap_start, max(obs_date) AS gap_end, count(*)::INT AS gap_days,
           count(*) FILTER (has_row) AS null_days
    FROM bad GROUP BY series_id, island)
SELECT g.*, b.obs_value AS value_before, a.obs_value AS value_after FROM gaps g
JOIN stored b ON b.series_id = g.series_id AND b.obs_date = gap_start - 1
JOIN stored a ON a.series_id = g.series_id AND a.obs_date = gap_end + 1
"""

CONSOLIDATED_STAGING = f"""
SELECT origin, series_id, obs_date, series_name, kind, obs_value, {", ".join(BAR_COLUMNS)}
FROM (SELECT 'bars' AS origin, * FROM {STORED_BARS} UNION ALL BY NAME SELECT 'values' AS origin, * FROM {STORED_VALUES})
LEFT JOIN series_manifest USING (series_id)
WHERE obs_date >= DATE '2000-01-01' AND list_count([obs_value, {", ".join(BAR_COLUMNS)}]) > 0
"""

FILLED_BARS = f"""
SELECT * EXCLUDE (own_cells), (list_count([{", ".join(BAR_COLUMNS)}]) - own_cells)::INT AS filled_cells
FROM (
    SELECT series_id, obs_date, list_count([{", ".join(BAR_COLUMNS)}]) AS own_cells,
           {", ".join(f"last_value({name} IGNORE NULLS) OVER w AS {name}" for name in BAR_COLUMNS)}
    FROM {STORED_BARS} WINDOW w AS (PARTITION BY series_id ORDER BY obs_date))
"""

LATEST_WEEKDAY_BARS = f"""
SELECT series_id, obs_date, row_number() OVER (PARTITION BY series_id ORDER BY obs_date) - 1 AS row_no,
       {", ".join(BAR_COLUMNS)}
FROM (
    SELECT * FROM {STORED_BARS} WHERE isodow(obs_date) <= 5 AND open_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) <= 300)
"""

DAILY_EWMA = f"SELECT series_id, obs_date, obs_value, ema AS ema_30 FROM {with_ewma(STORED_VALUES, 30)}"

PRIOR_RANGE = f"""
SELECT *, (min_range < obs_value AND obs_value < max_range) IS NOT TRUE AS outside_range
FROM (
    SELECT *, lag(obs_value) OVER w AS previous_value,
           min(obs_value) OVER w AS min_range, max(obs_value) OVER w AS max_range
    FROM {STORED_VALUES}
    WINDOW w AS (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

_MEANS_BY_SPAN = " UNION ALL ".join(
    f"SELECT *, {span} AS span FROM {with_ewma('targets', span)}"
    for span in (5, 10, 30, 60, 120)
)

SPAN_ERRORS = f"""
WITH targets AS (SELECT v.* FROM {STORED_VALUES} v JOIN series_manifest USING (series_id) WHERE kind = 'target'),
errors AS (
    SELECT *, obs_value - lag(ema) OVER (PARTITION BY series_id, span ORDER BY obs_date) AS error
    FROM ({_MEANS_BY_SPAN}))
SELECT series_id, span, count(*) AS scored_rows, sqrt(avg(error * error)) AS rmse
FROM errors WHERE isodow(obs_date) <= 5 AND error IS NOT NULL GROUP BY ALL
"""
