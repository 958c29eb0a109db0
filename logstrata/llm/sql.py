"""DuckDB equivalents of the built-in queries, limited to the columns that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append({_WORDS.format(_LOWERED)}, '')) AS token FROM documents
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE doc_id NOT IN (FROM held_out) GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.1::DOUBLE) / (SELECT sum(n) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
"""

SHINGLE_GROUPS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, {_WORDS.format(_LOWERED)} AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (s)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, min(other) = doc_id AS kept
FROM reached GROUP BY doc_id
"""
