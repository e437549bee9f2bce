WITH concepts AS (
    SELECT source_file, entry_position, eob_type, found.key AS path, unnest(found.value) AS concept
    FROM (
        SELECT source_file, entry_position, eob_type, unnest(map_entries(MAP {
            'type': json_extract(resource, ['$.type']),
            'item[].service': json_extract(resource, '$.item[*].service'),
            'item[].productOrService': json_extract(resource, '$.item[*].productOrService'),
            'diagnosis[].diagnosisCodeableConcept': json_extract(resource, '$.diagnosis[*].diagnosisCodeableConcept'),
            'diagnosis[].type[]': json_extract(resource, '$.diagnosis[*].type[*]'),
            'item[].adjudication[].category': json_extract(resource, '$.item[*].adjudication[*].category'),
            'addItem[].adjudication[].category': json_extract(resource, '$.addItem[*].adjudication[*].category'),
            'total[].category': json_extract(resource, '$.total[*].category')
        })) AS found
        FROM raw_claims
    )
),
codings AS (
    SELECT * EXCLUDE (concept), unnest(json_extract(concept, '$.coding[*]')) AS coding FROM concepts
    UNION ALL
    SELECT * EXCLUDE (concept), json_object('system', '<text>', 'code', concept ->> 'text')
    FROM concepts WHERE (concept ->> 'text') IS NOT NULL
)
SELECT
    eob_type, path, coding ->> 'system' AS code_system, coding ->> 'code' AS code, coding ->> 'version' AS code_version,
    count(*) AS occurrence_count, count(DISTINCT (source_file, entry_position)) AS resource_count
FROM codings
WHERE coding != 'null'
GROUP BY ALL
