"""DuckDB reference SQL for the ``panels`` queries that do not require model training."""

from troyline.domain import BAR_SLOTS, FEATURES, SLOTS
from troyline.queries.inputs_sql import STORED_BARS, STORED_VALUES, with_ewma

_MEMBER_ROWS = f"""
members AS (SELECT *, count(*) OVER (PARTITION BY panel_id) AS slots FROM panel_members WHERE slot IN {SLOTS}),
member_rows AS (
    SELECT m.*, obs_date, open_price AS value FROM members m JOIN {STORED_BARS} USING (series_id)
    WHERE slot IN {BAR_SLOTS}
    UNION ALL
    SELECT m.*, obs_date, obs_value FROM members m JOIN {STORED_VALUES} USING (series_id)
    WHERE slot NOT IN {BAR_SLOTS}),
spans AS (
    SELECT panel_id, slot, min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM members LEFT JOIN member_rows USING (panel_id, slot) GROUP BY ALL)"""

COMMON_START = f"""
WITH {_MEMBER_ROWS}
SELECT panel_id, count(*) AS members, count(*) - count(first_date) AS empty_members,
       max(first_date) AS common_start, min(last_date) AS common_end,
       first(slot ORDER BY first_date DESC, slot) FILTER (first_date IS NOT NULL) AS limiting_slot
FROM spans GROUP BY panel_id
"""

TRIMMED_MEMBERS = f"""
WITH {_MEMBER_ROWS}
SELECT panel_id, slot, obs_date, series_id, value AS obs_value FROM member_rows r
WHERE NOT EXISTS (SELECT 1 FROM spans s WHERE s.panel_id = r.panel_id AND s.first_date > r.obs_date)
"""

ALIGNED_PANELS = f"""
WITH {_MEMBER_ROWS}
SELECT panel_id, obs_date, list(value ORDER BY slot) AS slot_values, (count(*) - count(value))::INT AS null_slots
FROM member_rows GROUP BY panel_id, obs_date, slots HAVING count(*) = slots
"""

ALIGNMENT_LOSS = f"""
WITH {_MEMBER_ROWS},
panel_dates AS (
    SELECT panel_id, obs_date, count(*) = slots AS is_shared, obs_date < common_start AS is_early, list(slot) AS holders
    FROM member_rows JOIN (SELECT panel_id, max(first_date) AS common_start FROM spans GROUP BY ALL) USING (panel_id)
    GROUP BY panel_id, obs_date, slots, common_start)
SELECT panel_id, slot, series_id, count(*) FILTER (holds) AS stored_dates,
       count(*) FILTER (holds AND is_early) AS trimmed_dates, count(*) FILTER (is_shared) AS aligned_dates,
       count(*) FILTER (holds AND NOT is_early AND NOT is_shared) AS unmatched_dates,
       count(*) FILTER (NOT holds AND NOT is_early) AS lacking_dates
FROM (SELECT *, list_contains(holders, slot) AS holds FROM members LEFT JOIN panel_dates USING (panel_id)) GROUP BY ALL
"""

_SLOT_COLUMNS = ", ".join(
    f"max(value) FILTER (slot = '{name}') AS {name}"
    for name in FEATURES
    if name in SLOTS
)

MODEL_DATASET = f"""
WITH {_MEMBER_ROWS},
targets AS (SELECT * FROM {STORED_VALUES} WHERE series_id IN (SELECT series_id FROM members WHERE slot = 'gold_open'))
SELECT panel_id, obs_date, {_SLOT_COLUMNS}, max(ema) FILTER (slot = 'gold_open') AS gold_ema_30,
       max(value) FILTER (slot = 'gold_open') AS gold_open
FROM member_rows LEFT JOIN {with_ewma("targets", 30)} USING (series_id, obs_date)
WHERE isodow(obs_date) <= 5 GROUP BY panel_id, obs_date HAVING count(*) = 12
"""
