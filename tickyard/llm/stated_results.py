"""DuckDB reference queries for the corpus results that can be expressed in SQL. Used as test oracles."""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along,
                                      lead(word, 3) OVER along) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT doc_id, other
    FROM (SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes USING (doc_id) JOIN (SELECT doc_id AS other, n_shingles AS n_other FROM sizes) USING (other)
    WHERE 100 * shared >= 85 * (n_shingles + n_other - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n_shingles, (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place - back) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) steps(back) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""
