"""DuckDB SQL fragments shared by the reference queries. Each input table is exposed as a view of the same name."""

from troyline.domain import BAR_COLUMNS, FEATURES, LABEL


def finite_or_null_sql(*columns: str) -> str:
    """Build a select list that replaces non-finite values in ``columns`` with null."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def number(expr: str) -> str:
    """Build SQL that parses the string expression ``expr`` as a finite double, or null if invalid."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def day(expr: str) -> str:
    """Build SQL that parses the string expression ``expr`` as an ISO date, or null if invalid."""
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso} THEN try_cast({expr} AS DATE) END"


def days(start: str, end: str) -> str:
    """Build a select expression that generates one row per date from ``start`` to ``end``, inclusive."""
    return f"unnest(generate_series({start}::TIMESTAMP, {end}::TIMESTAMP, INTERVAL 1 DAY))::DATE"


def deduplicate_lines_sql(table: str, key: str, columns: str) -> str:
    """Build a subquery that keeps the row with the highest line number per key and date."""
    return f"""(
    SELECT {key}, obs_date, {columns} FROM {table}
    QUALIFY row_number() OVER (PARTITION BY {key}, obs_date ORDER BY line_no DESC) = 1)"""


def with_ewma(rows: str, span: int) -> str:
    """Build a subquery that adds an ``ema`` column to ``rows``.

    The weighted sum is computed directly with a lookback of 25 spans, since older values have weights below 1e-21.
    """
    weight = f"pow({span - 1}::DOUBLE / {span + 1}, position - past.position)"
    return f"""(
    WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date) AS position FROM {rows}),
    recent AS (
        SELECT series_id, position, list({{'position': position, 'value': obs_value}}) OVER (
            PARTITION BY series_id ORDER BY position RANGE {25 * span} PRECEDING) AS pasts
        FROM numbered WHERE obs_value IS NOT NULL),
    means AS (
        SELECT series_id, position,
               list_sum([past.value * {weight} FOR past IN pasts]) / list_sum([{weight} FOR past IN pasts]) AS ema
        FROM recent)
    SELECT n.series_id, n.obs_date, n.obs_value, m.ema
    FROM numbered n ASOF LEFT JOIN means m ON m.series_id = n.series_id AND n.position >= m.position)"""


STORED_BARS = deduplicate_lines_sql(
    "staged_bars", "series_id", finite_or_null_sql(*BAR_COLUMNS)
)
STORED_VALUES = deduplicate_lines_sql(
    "staged_values", "series_id", finite_or_null_sql("obs_value")
)
DATASETS = deduplicate_lines_sql(
    "dataset_rows", "dataset_id", finite_or_null_sql(*FEATURES, LABEL)
)

DELIVERIES = f"""(
    SELECT DISTINCT obs_id, series_id, fetched_at, obs_date, {finite_or_null_sql("obs_value")}
    FROM observations WHERE obs_date IS NOT NULL)"""

NON_NULL_DELIVERIES = f"(SELECT * FROM {DELIVERIES} WHERE obs_value IS NOT NULL)"

IS_LATEST_DELIVERY = "row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at DESC, obs_id DESC) = 1"

LATEST_DELIVERIES = f"(SELECT * FROM {DELIVERIES} QUALIFY {IS_LATEST_DELIVERY})"

# CTEs: ``checked`` holds each payload's validation status, and ``entries`` holds the entries of valid payloads.
CHECKED_PAYLOADS = f"""
bodies AS (
    SELECT p.*, kind, provider, kind IN ('bars', 'target') AS holds_bars,
           json_extract(CASE WHEN json_valid(body) THEN body END, CASE kind WHEN 'indicator' THEN '$.data'
               WHEN 'observations' THEN '$.observations' ELSE '$."Time Series (Daily)"' END) AS collection
    FROM (SELECT DISTINCT * FROM payloads) p LEFT JOIN series_manifest USING (series_id)),
items AS (
    SELECT payload_id, holds_bars, json_keys(collection) AS keys,
           CASE WHEN holds_bars THEN collection -> '$.*' ELSE collection -> '$[*]' END AS items
    FROM bodies WHERE json_type(collection) = CASE WHEN holds_bars THEN 'OBJECT' ELSE 'ARRAY' END),
texts AS (
    SELECT *, CASE WHEN holds_bars THEN key ELSE entry ->> 'date' END AS date_text,
           CASE WHEN holds_bars THEN entry ->> '$."1. open"' ELSE entry ->> 'value' END AS value_text
    FROM (SELECT payload_id, holds_bars, unnest(keys) AS key, unnest(items) AS entry,
                 generate_subscripts(items, 1) AS position FROM items)),
typed AS (
    SELECT payload_id, position, value_text, {day("date_text")} AS obs_date, {number("value_text")} AS obs_value,
           {number("high")} AS high_price, {number("low")} AS low_price,
           {number("closing")} AS close_price, {number("traded")} AS volume
    FROM (SELECT *, entry ->> '$."2. high"' AS high, entry ->> '$."3. low"' AS low,
                 entry ->> '$."4. close"' AS closing, entry ->> '$."5. volume"' AS traded FROM texts)),
checked AS (
    SELECT payload_id, series_id, batch_id, fetched_at, fetch_error, kind, provider, CASE
        WHEN coalesce(kind, '') NOT IN ('bars', 'target', 'observations', 'indicator') THEN 'unknown_series'
        WHEN fetch_error IS NOT NULL THEN 'fetch_error'
        WHEN regexp_full_match(coalesce(body, ''), '[ \\t\\r\\n]*') THEN 'empty_body'
        WHEN NOT json_valid(body) THEN 'not_json'
        WHEN size IS NULL THEN 'no_entries'
        WHEN dates < size THEN 'bad_date'
        WHEN kind = 'indicator' AND numbers < size THEN 'bad_value'
        ELSE 'ok' END AS verdict
    FROM bodies LEFT JOIN (
        SELECT payload_id, count(*) AS size, count(obs_date) AS dates, count(obs_value) AS numbers
        FROM typed GROUP BY ALL) USING (payload_id)),
entries AS (
    SELECT *, obs_value AS open_price, high_price - low_price AS high_low
    FROM checked JOIN typed USING (payload_id) WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY payload_id, obs_date ORDER BY position DESC) = 1)"""

IS_LATEST_ENTRY = "row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at DESC, payload_id DESC) = 1"
