"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (SELECT doc_id, NULL AS item_id, text, true AS is_document FROM documents
               UNION ALL SELECT NULL, item_id::VARCHAR, text, false FROM benchmark),
worded AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
outlooks AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_no, item_id, is_document, unnest(words) AS word, generate_subscripts(words, 1) AS first
          FROM worded)
),
item_windows AS (
    SELECT item_id, array_to_string(ahead, ' ') AS passage, len(ahead) AS item_size
    FROM outlooks WHERE NOT is_document AND (first = 1 OR len(ahead) = 10)
),
document_windows AS (
    SELECT row_no, first, size, array_to_string(ahead[:size], ' ') AS passage
    FROM outlooks, (SELECT DISTINCT item_size AS size FROM item_windows) WHERE is_document AND len(ahead) >= size
),
hit_words AS (
    SELECT row_no, item_id, unnest(range(first, first + size)) AS place
    FROM document_windows JOIN item_windows USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT hit_words.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hit_words.item_id, ',' ORDER BY hit_words.item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM worded LEFT JOIN hit_words USING (row_no) WHERE is_document GROUP BY row_no, doc_id, len(words)
"""

TEXT_COUNTS_AND_BASE_RULES = r"""
WITH worded AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS passage
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (SELECT row_no, place FROM windows QUALIFY count(passage) OVER (PARTITION BY row_no, passage) > 1),
covered AS (SELECT row_no, count(DISTINCT place + range) AS words FROM repeated, range(3) GROUP BY row_no)
SELECT doc_id, len(worded.words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.words, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (row_no)
"""
