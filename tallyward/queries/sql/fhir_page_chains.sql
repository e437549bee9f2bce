WITH RECURSIVE linked AS (
    SELECT
        ingested_at, source_file, json_extract(document, '$.link[*]') AS links,
        nullif([l FOR l IN links IF (l ->> 'relation') = 'self'][1] ->> 'url', '') AS url,
        nullif([l FOR l IN links IF (l ->> 'relation') = 'next'][1] ->> 'url', '') AS next_url,
        nullif([l FOR l IN links IF (l ->> 'relation') = 'previous'][1] ->> 'url', '') AS previous_url,
        list_count(json_extract_string(document, '$.entry[*].resource')) AS entries
    FROM fhir_documents
    WHERE (document ->> 'resourceType') = 'Bundle'
),
kept AS (
    SELECT * FROM linked WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY ingested_at, source_file) = 1
),
walks(visited, entry_count, next_url) AS (
    SELECT [url], entries, next_url FROM kept WHERE previous_url IS NULL
    UNION ALL
    SELECT list_append(visited, url), entry_count + entries, kept.next_url
    FROM walks JOIN kept ON url = walks.next_url
    WHERE NOT list_contains(visited, url)
)
SELECT
    visited[1] AS start_url, len(visited) AS page_count, entry_count, visited[-1] AS last_url,
    CASE WHEN next_url IS NULL THEN 'complete' WHEN list_contains(visited, next_url) THEN 'loop' ELSE 'broken' END
        AS end_state
FROM walks
QUALIFY page_count = max(page_count) OVER (PARTITION BY start_url)
