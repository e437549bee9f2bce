WITH RECURSIVE resources AS (
    SELECT row_number() OVER () AS id, count(*) OVER (PARTITION BY resource_type) AS peers, resource_type, resource
    FROM unpacked_resources
    WHERE valid_resource
),
nodes(id, peers, resource_type, depth, path, value) AS (
    SELECT id, peers, resource_type, 0, '', resource FROM resources
    UNION ALL
    SELECT id, peers, resource_type, depth + 1, path || child[1], child[2]::JSON
    FROM (
        SELECT id, peers, resource_type, depth, path, unnest(CASE json_type(value)
            WHEN 'OBJECT' THEN list_zip(['.' || key FOR key IN json_keys(value)], json_extract(value, '$.*'))
            ELSE [('[]', element) FOR element IN list_append(json_extract(value, '$[*]'), 'null')]
        END) AS child
        FROM nodes
        WHERE json_type(value) IN ('OBJECT', 'ARRAY')
    )
),
kinds AS (SELECT id, peers, resource_type, depth, path[2:] AS path, json_type(value) AS kind FROM nodes WHERE depth > 0)
SELECT
    resource_type, path, min(depth) = 1 AS is_top_level,
    path LIKE '%[]' OR bool_or(kind = 'ARRAY') AS is_array, bool_or(kind = 'OBJECT') AS is_object,
    max(peers) - count(DISTINCT id) FILTER (kind != 'NULL') AS missing_count,
    resource_type = 'ExplanationOfBenefit' AND path LIKE '%.value' AND bool_or(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
        AND regexp_matches(path, '(?i)amount|money|adjudication|benefit|cost|payment|total') AS is_amount_candidate
FROM kinds
GROUP BY 1, 2
