"""DuckDB reference SQL for the ``files`` queries."""

from troyline.domain import BAR_COLUMNS
from troyline.queries.inputs_sql import STORED_BARS, STORED_VALUES, day, number

_CELLS = f"""
files AS (
    SELECT file_id, file_path, [string_split(line, ',') FOR line IN regexp_split_to_array(csv_text, '\\r?\\n')
                                IF line <> ''] AS lines
    FROM staged_files),
readable AS (SELECT *, lines[1] AS header FROM files WHERE lines[1][1] = 'date'),
numbered AS (
    SELECT file_id, file_path, header, unnest(lines) AS cells, generate_subscripts(lines, 1) AS line_no FROM readable),
cells AS (
    SELECT file_id, file_path, line_no, {day("cells[1]")} AS obs_date,
           generate_subscripts(cells, 1)::INT AS column_no, unnest(header) AS column_name, unnest(cells) AS cell
    FROM numbered WHERE len(cells) = len(header) AND obs_date IS NOT NULL)"""

FILE_VALUES = f"""
WITH {_CELLS}
SELECT file_id, obs_date, column_no, split_part(split_part(file_path, '/', -1), '.', 1) AS series_name,
       column_name, {number("cell")} AS obs_value
FROM cells WHERE column_no > 1 QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, obs_date)
"""

IMPORTED_FILES = f"""
SELECT file_id, obs_date, series_name,
       first(obs_value ORDER BY column_name NOT LIKE '% open', column_no) AS obs_value,
       first(obs_value ORDER BY column_no) FILTER (column_name LIKE '% open') AS open_price,
       first(obs_value ORDER BY column_no) FILTER (column_name LIKE '% high') AS high_price,
       first(obs_value ORDER BY column_no) FILTER (column_name LIKE '% low') AS low_price,
       first(obs_value ORDER BY column_no) FILTER (column_name LIKE '% close') AS close_price,
       first(obs_value ORDER BY column_no) FILTER (column_name LIKE '% volume') AS volume,
       first(obs_value ORDER BY column_no) FILTER (column_name LIKE '% high-low') AS high_low
FROM ({FILE_VALUES}) GROUP BY ALL
"""

COLUMN_CATALOG = f"""
WITH {_CELLS},
headers AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name FROM readable),
counted AS (
    SELECT file_id, column_no, column_name, count(cell) AS cells, count(*) FILTER (cell = '') AS empty_cells,
           count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]{{1,18}}')) AS integers,
           count({number("cell")}) AS numbers
    FROM headers LEFT JOIN cells USING (file_id, column_no, column_name) GROUP BY ALL)
SELECT file_id, column_no, column_name,
       CASE WHEN column_no = 1 THEN 'date' WHEN empty_cells = cells THEN 'empty'
            WHEN empty_cells + integers = cells THEN 'bigint'
            WHEN empty_cells + numbers = cells THEN 'double' ELSE 'string' END AS inferred_type,
       cells, empty_cells, NOT regexp_matches(column_name, 'high|low|close|volume') AS model_column
FROM counted
"""

EXPORTED_BARS = f"""
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY obs_date) - 1 AS row_no, series_name,
       strftime(obs_date, '%Y-%m-%d') AS date_text, {", ".join(BAR_COLUMNS)}
FROM {STORED_BARS} JOIN series_manifest USING (series_id)
"""

EXPORTED_VALUES = f"""
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY obs_date) - 1 AS row_no,
       series_name || CASE kind WHEN 'indicator' THEN '_%' WHEN 'target' THEN ' open' ELSE '' END AS column_name,
       strftime(obs_date, '%Y-%m-%d') AS date_text, obs_value
FROM {STORED_VALUES} JOIN series_manifest USING (series_id) WHERE kind IN ('indicator', 'observations', 'target')
"""
