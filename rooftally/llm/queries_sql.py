"""DuckDB equivalents of the corpus queries that can be expressed in SQL. Assumes doc_id is unique and non-null."""

_LOWERCASE_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_SQL.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS_SQL} AS words FROM benchmark),
phrases AS (
    SELECT item_id, least(len(words), 13) AS size,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM items WHERE len(words) > 0
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT size FROM phrases) ON size <= len(words)
),
covered AS (
    SELECT doc_id, item_id, unnest(range(first, first + size)) AS place FROM windows JOIN phrases USING (phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

COMMON_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS number FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_SQL.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(doc_id < keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
