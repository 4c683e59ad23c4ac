"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

# Compare all document pairs that share a shingle, then find connected components with a recursive CTE.
DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, word, following
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:] || ['']) AS following FROM worded)
    WHERE word IS NOT NULL AND (following <> '' OR n = 1)),
sizes AS (SELECT doc_id, count(word) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (word, following) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes sa ON sa.doc_id = a JOIN sizes sb ON sb.doc_id = b
    WHERE 100 * n >= 80 * (sa.n_shingles + sb.n_shingles - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH
split AS (
    SELECT doc_id, source, count(*) OVER (PARTITION BY source) AS host_pages, string_split(text, chr(10)) AS lines
    FROM documents),
lines AS (SELECT doc_id, source, host_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
trimmed AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines),
counted AS (SELECT source, content, count(DISTINCT doc_id) AS pages FROM trimmed WHERE content <> '' GROUP BY ALL),
judged AS (
    SELECT doc_id, line, place, coalesce(pages >= 5 AND pages / host_pages > 0.02, false) AS dropped
    FROM trimmed LEFT JOIN counted USING (source, content))
SELECT doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') END AS text,
    count(line) AS n_lines,
    count(line) FILTER (dropped) AS n_dropped_lines
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
