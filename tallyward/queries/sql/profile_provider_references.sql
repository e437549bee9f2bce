WITH observations(eob_type, path, value, role_code) AS (
    SELECT eob_type, 'provider', json_extract(resource, '$.provider'), NULL FROM raw_claims
    UNION ALL
    SELECT
        eob_type, 'careTeam[].provider', json_extract(member, '$.provider'),
        nullif(array_to_string([c FOR c IN json_extract_string(member, '$.role.coding[*].code') IF c != ''], '|'), '')
    FROM (SELECT eob_type, unnest(json_extract(resource, '$.careTeam[*]')) AS member FROM raw_claims)
    UNION ALL
    SELECT eob_type, 'item[].careTeamSequence', unnest(json_extract(resource, '$.item[*].careTeamSequence')), NULL
    FROM raw_claims
    UNION ALL
    SELECT eob_type, 'item[].careTeamLinkId', unnest(json_extract(resource, '$.item[*].careTeamLinkId')), NULL
    FROM raw_claims
)
SELECT
    eob_type, path, value ->> '$.identifier.system' AS identifier_system, role_code,
    count(*) AS observation_count, count(value ->> 'reference') AS reference_count,
    count(value ->> '$.identifier.value') AS identifier_count,
    count(DISTINCT value ->> '$.identifier.value') AS distinct_identifier_count
FROM observations
WHERE value != 'null'
GROUP BY ALL
