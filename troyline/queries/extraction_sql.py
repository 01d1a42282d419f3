"""DuckDB reference queries for the results of ``extraction``."""

from troyline.domain import BAR_COLUMNS
from troyline.queries.inputs_sql import (
    CHECKED_PAYLOADS,
    IS_LATEST_ENTRY,
    STORED_BARS,
    STORED_VALUES,
    days,
)

SOURCE_REQUESTS = """
WITH stored AS (
    SELECT series_id, true AS is_bars, obs_date FROM staged_bars
    UNION SELECT series_id, false, obs_date FROM staged_values),
listed AS (SELECT series_id, is_bars, list(obs_date ORDER BY obs_date DESC) AS dates FROM stored GROUP BY ALL),
resumed AS (
    SELECT m.*, dates, CASE WHEN lookback_rows > 0 AND kind <> 'indicator' THEN dates[lookback_rows] END AS resume_date
    FROM series_manifest m LEFT JOIN listed l ON l.series_id = m.series_id AND is_bars = (kind = 'bars'))
SELECT series_id, provider, symbol, coalesce(len(dates), 0) AS stored_dates,
       coalesce(resume_date, DATE '2000-01-01') AS start_date, DATE '2002-04-30' AS end_date,
       CASE WHEN kind = 'observations' THEN 'range' WHEN kind NOT IN ('bars', 'target') THEN 'all'
            WHEN resume_date IS NULL THEN 'full' ELSE 'compact' END AS fetch_mode
FROM resumed
"""

FETCHED_PAYLOADS = """
WITH newest AS (
    SELECT * REPLACE (CASE WHEN fetch_error IS NULL THEN body END AS body) FROM payloads
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, payload_id DESC) = 1)
SELECT series_id,
       CASE WHEN payload_id IS NULL THEN 'no_answer' WHEN fetch_error IS NULL THEN 'ok' ELSE 'error' END AS outcome,
       fetch_error, body, strlen(body) AS body_bytes
FROM series_manifest LEFT JOIN newest USING (series_id)
"""

PAYLOAD_VERDICTS = f"""
WITH {CHECKED_PAYLOADS}
SELECT payload_id, c.series_id, c.verdict, nullif(count(obs_date), 0) AS entry_dates,
       min(obs_date) AS first_date, max(obs_date) AS last_date
FROM checked c LEFT JOIN entries USING (payload_id) GROUP BY ALL
"""

STATUS_BY_RUN = f"""
WITH {CHECKED_PAYLOADS},
expected AS (SELECT series_id, unnest((SELECT list(DISTINCT batch_id) FROM payloads)) AS batch_id FROM series_manifest),
counted AS (
    SELECT series_id, batch_id, count(payload_id) AS attempts, count(*) FILTER (verdict = 'ok') AS usable
    FROM expected LEFT JOIN checked USING (series_id, batch_id) GROUP BY ALL),
running AS (
    SELECT *, max(batch_id) FILTER (usable > 0) OVER w AS last_ok_batch, list(batch_id) OVER w AS runs
    FROM counted WINDOW w AS (PARTITION BY series_id ORDER BY batch_id))
SELECT series_id, batch_id, attempts, usable,
       CASE WHEN usable > 0 THEN 'ok' WHEN attempts > 0 THEN 'failed' ELSE 'not_fetched' END AS status, last_ok_batch,
       len([run FOR run IN runs IF last_ok_batch IS NULL OR run > last_ok_batch]) AS runs_behind
FROM running
"""

PARSED_BARS = f"""
WITH {CHECKED_PAYLOADS}
SELECT payload_id, obs_date, series_id, {", ".join(BAR_COLUMNS)} FROM entries WHERE kind IN ('bars', 'target')
"""

PARSED_OBSERVATIONS = f"""
WITH {CHECKED_PAYLOADS}
SELECT payload_id, obs_date, series_id, obs_value, CASE WHEN obs_value IS NOT NULL THEN 'number'
       WHEN coalesce(value_text, '.') = '.' THEN 'missing' ELSE 'unreadable' END AS value_state
FROM entries WHERE kind = 'observations'
"""

PARSED_RECORDS = f"""
WITH {CHECKED_PAYLOADS}
SELECT payload_id, obs_date, series_id, obs_value,
       row_number() OVER (PARTITION BY payload_id ORDER BY obs_date) - 1 AS row_no
FROM entries WHERE kind = 'indicator' AND obs_date >= DATE '2000-01-01'
"""

BAR_RESTATEMENTS = f"""
WITH {CHECKED_PAYLOADS},
fetched AS (SELECT * FROM entries WHERE kind = 'bars' QUALIFY {IS_LATEST_ENTRY}),
fields AS (
    SELECT series_id, obs_date, unnest(['open', 'high', 'low', 'close', 'volume']) AS field_name,
           unnest([s.open_price, s.high_price, s.low_price, s.close_price, s.volume]) AS stored_value,
           unnest([f.open_price, f.high_price, f.low_price, f.close_price, f.volume]) AS fetched_value, payload_id
    FROM fetched f JOIN {STORED_BARS} s USING (series_id, obs_date))
SELECT * FROM fields WHERE fetched_value IS NOT NULL AND fetched_value IS DISTINCT FROM stored_value
"""


def _merged(
    kind: str,
    history_sql: str,
    columns: tuple[str, ...],
    entry_filter: str,
    batch_filter: str,
) -> str:
    """Build SQL that upserts one series kind's forward-filled batch into its history. Requires ``CHECKED_PAYLOADS``."""
    filled_columns = ", ".join(
        f"last_value({name} IGNORE NULLS) OVER w AS {name}" for name in columns
    )
    merged_columns = ", ".join(
        f"coalesce(b.{name}, h.{name}) AS {name}" for name in columns
    )
    return f"""(
    WITH history AS (SELECT h.* FROM {history_sql} h JOIN series_manifest USING (series_id) WHERE kind = '{kind}'),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) AS lookback_rows FROM history),
    calendar AS (
        SELECT series_id, {days("coalesce(obs_date, DATE '2000-01-01')", "DATE '2002-04-30'")} AS obs_date
        FROM series_manifest LEFT JOIN ranked USING (series_id, lookback_rows)
        WHERE series_id IN (SELECT series_id FROM entries WHERE kind = '{kind}')),
    newest AS (SELECT * FROM entries WHERE kind = '{kind}' AND {entry_filter} QUALIFY {IS_LATEST_ENTRY}),
    batch AS (
        SELECT series_id, obs_date, {filled_columns} FROM calendar FULL JOIN newest USING (series_id, obs_date)
        WINDOW w AS (PARTITION BY series_id ORDER BY obs_date))
    SELECT series_id, obs_date, {merged_columns}
    FROM history h FULL JOIN (SELECT * FROM batch WHERE {batch_filter}) b USING (series_id, obs_date))"""


_BARS = f"""(
    SELECT b.* FROM {_merged("bars", STORED_BARS, BAR_COLUMNS, "true", "true")} b JOIN series_manifest USING (series_id)
    WHERE series_id NOT IN (SELECT series_id FROM entries)
       OR (obs_date >= DATE '2000-01-01' AND (open_price IS NOT NULL OR NOT drop_leading_nulls)))"""

_OBSERVATIONS = _merged(
    "observations",
    STORED_VALUES,
    ("obs_value",),
    "obs_date >= DATE '2000-01-01'",
    "true",
)

_TARGETS = _merged(
    "target", STORED_VALUES, ("obs_value",), "true", "obs_value IS NOT NULL"
)

_INDICATORS = f"""(
    WITH newest AS (
        SELECT * FROM entries WHERE kind = 'indicator'
        QUALIFY rank() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, payload_id DESC) = 1),
    recent AS (SELECT * FROM newest WHERE obs_date >= DATE '2000-01-01'),
    calendar AS (
        SELECT series_id, {days("DATE '2000-01-01'", "DATE '2002-04-30'")} AS obs_date
        FROM (SELECT DISTINCT series_id FROM newest)
        UNION SELECT series_id, obs_date FROM recent)
    SELECT c.series_id, c.obs_date, obs_value
    FROM calendar c ASOF LEFT JOIN recent r ON r.series_id = c.series_id AND c.obs_date >= r.obs_date
    UNION ALL
    SELECT h.* FROM {STORED_VALUES} h JOIN series_manifest USING (series_id)
    WHERE kind = 'indicator' AND series_id NOT IN (SELECT series_id FROM newest))"""

_ALL_KINDS = f"""(
    SELECT series_id, obs_date, 'bars' AS kind, open_price AS obs_value FROM {_BARS}
    UNION ALL SELECT series_id, obs_date, 'observations', obs_value FROM {_OBSERVATIONS}
    UNION ALL SELECT series_id, obs_date, 'target', obs_value FROM {_TARGETS}
    UNION ALL SELECT series_id, obs_date, 'indicator', obs_value FROM {_INDICATORS})"""

REFRESHED_BARS = f"WITH {CHECKED_PAYLOADS} SELECT * FROM {_BARS}"

REFRESHED_OBSERVATIONS = f"WITH {CHECKED_PAYLOADS} SELECT * FROM {_OBSERVATIONS}"

REFRESHED_TARGETS = f"WITH {CHECKED_PAYLOADS} SELECT * FROM {_TARGETS}"

REFRESHED_INDICATORS = f"WITH {CHECKED_PAYLOADS} SELECT * FROM {_INDICATORS}"

EXTRACTION_STATUS = f"""
WITH {CHECKED_PAYLOADS},
fetched AS (
    SELECT series_id, count(payload_id) AS payloads, count(*) FILTER (verdict <> 'ok') AS unusable
    FROM series_manifest LEFT JOIN checked USING (series_id) GROUP BY ALL)
SELECT series_id,
       CASE WHEN payloads > unusable THEN 'refreshed' WHEN payloads > 0 THEN 'failed' ELSE 'not_fetched' END AS status,
       payloads, unusable, count(obs_date) AS stored_rows, min(obs_date) AS first_date, max(obs_date) AS last_date,
       arg_max_null(obs_value, obs_date) AS last_value
FROM fetched LEFT JOIN {_ALL_KINDS} USING (series_id) GROUP BY ALL
"""

INITIAL_LOAD = f"""
WITH staged_bars AS (SELECT * FROM main.staged_bars WHERE false),
staged_values AS (SELECT * FROM main.staged_values WHERE false),
{CHECKED_PAYLOADS}
SELECT * FROM {_ALL_KINDS}
"""
