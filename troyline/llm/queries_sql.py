"""DuckDB SQL reference implementations of ``queries``, independent of the algorithms the operators use."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# Expects a ``units`` table with one ``unit`` per document and position, and the window starting there as ``content``.
_FLAGGED_UNITS_CTES = """
starts AS (
    SELECT doc_id, place, unit, content NOTNULL AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_later
    FROM units),
judged AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed,
           bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
               IS TRUE AS follows_removed
    FROM starts)"""

REPEATED_BYTES = f"""
WITH units AS (
    SELECT doc_id, place, hex(bytes[place:place]) AS unit,
           CASE WHEN place + 49 <= octet_length(bytes) THEN bytes[place:place + 49] END AS content
    FROM (SELECT doc_id, encode(text) AS bytes, unnest(generate_series(1, strlen(text))) AS place FROM documents)),
{_FLAGGED_UNITS_CTES}
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND NOT follows_removed) AS n_spans,
       sha256(unhex(coalesce(string_agg(unit, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH units AS (
    SELECT *, CASE WHEN count(*) OVER w = 50 THEN string_agg(unit, ' ') OVER w END AS content
    FROM (SELECT doc_id, generate_subscripts({_WORDS_EXPR}, 1) AS place, unnest({_WORDS_EXPR}) AS unit FROM documents)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
{_FLAGGED_UNITS_CTES}
SELECT doc_id, count(place) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(unit, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE folded AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT doc_id, {_WORDS_EXPR} AS words FROM folded)),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w)
               AS shingle
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""
