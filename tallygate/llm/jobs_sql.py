"""What five of the corpus jobs return, in DuckDB SQL.

The statements compare everything with everything, so they share no shortcut with the jobs.
"""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower(text: str) -> str:
    return f"translate(coalesce({text}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATES = f"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower("text")}, {_NON_WHITESPACE_PATTERN}) AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i + 1:i + 3], ' ') FOR i IN range(greatest(len(w) - 2, 1))])
               AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_CONTAMINATION = f"""
WITH
texts AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower("text")}, {_ALPHANUMERIC_PATTERN}) AS w FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_ascii_lower("text")}, {_ALPHANUMERIC_PATTERN}) AS w,
           least(len(w), 10) AS width
    FROM benchmark),
windows AS (
    SELECT item_id, unnest([w[i + 1:i + width] FOR i IN range(len(w) - width + 1)]) AS words
    FROM items WHERE width > 0),
runs AS (
    SELECT doc_id, width, unnest(range(len(w) - width + 1)) AS start,
           unnest([w[i + 1:i + width] FOR i IN range(len(w) - width + 1)]) AS words
    FROM texts JOIN (SELECT DISTINCT width FROM items WHERE width > 0) ON width <= len(w)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM runs JOIN windows USING (words))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY ALL
"""

REPEATED_LINES = f"""
WITH
lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, number) AS turn,
           list_distinct(regexp_extract_all(lower(line), {_NON_WHITESPACE_PATTERN})) AS tokens
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
          FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))),
tokens AS (SELECT turn, len(tokens) AS size, unnest(tokens) AS token FROM lines),
repeats AS (
    SELECT DISTINCT a.turn FROM tokens a JOIN tokens b ON a.token = b.token AND b.turn < a.turn
    GROUP BY a.turn, b.turn, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(repeats.turn) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (repeats.turn IS NULL), '')
               AS text
    FROM lines LEFT JOIN repeats ON lines.turn = repeats.turn GROUP BY ALL)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

PAGE_ARCHIVES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id)
               AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
