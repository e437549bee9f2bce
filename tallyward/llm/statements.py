"""DuckDB SQL reference implementations of the corpus queries, used to validate the Spark results.

They compare every pair of documents that shares a shingle, so they are only suitable for small tables.
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT
        doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS (
    SELECT here, there
    FROM (
        SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = here
    JOIN sizes b ON b.doc_id = there
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
),
reached AS (
    SELECT doc_id, doc_id AS here FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id, n_shingles, min(here) AS component_id, doc_id = min(here) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed
),
starts AS (SELECT *, len(run) = 5 AND count(*) OVER (PARTITION BY doc_id, run) > 1 AS repeated FROM runs),
covered AS (
    SELECT doc_id FROM starts
    QUALIFY bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(*) FROM covered WHERE covered.doc_id = split.doc_id) AS n_repeat_words,
    n_words < 10 OR 100 * (SELECT count(*) FROM covered WHERE covered.doc_id = split.doc_id) > 20 * n_words
        AS base_failed
FROM split
"""
