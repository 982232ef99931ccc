"""Brute-force DuckDB SQL reference implementations of the text queries, intended for small tables."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([w[i:i + 4] FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY {_LOWERCASE_TEXT_SQL})
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH
docs AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS w, least(len(w), 13) AS n FROM benchmark),
windows AS (SELECT item, unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS run FROM items WHERE n > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS start,
           unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM docs, (SELECT DISTINCT n FROM items WHERE n > 0)
),
hits AS (SELECT doc_id, item, unnest(range(start, start + len(run))) AS word FROM runs JOIN windows USING (run))
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH sized AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM sized
"""
