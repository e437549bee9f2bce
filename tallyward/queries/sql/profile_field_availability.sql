WITH meanings AS (
    SELECT source_file, entry_position, list(profile_meaning) AS meant
    FROM raw_adjudications JOIN adjudication_codes USING (adjudication_code)
    GROUP BY ALL
),
found AS (
    SELECT eob_type, unnest(map_entries(MAP {
        'patient reference': json_extract(resource, ['$.patient.reference']),
        'billable period start': json_extract(resource, ['$.billablePeriod.start']),
        'billable period end': json_extract(resource, ['$.billablePeriod.end']),
        'provider': json_extract(resource, ['$.provider', '$.careTeam']),
        'diagnosis': json_extract(resource, ['$.diagnosis']),
        'items': json_extract(resource, ['$.item']),
        'HCPCS/service': json_extract(resource, '$.item[*].service') || json_extract(resource,
            '$.item[*].productOrService'),
        'payment': json_extract(resource, ['$.payment']),
        'insurance/coverage': json_extract(resource, ['$.insurance'])
    })) AS field
    FROM raw_claims
),
tests(eob_type, field, populated) AS (
    SELECT eob_type, field.key, len([v FOR v IN field.value IF v::TEXT NOT IN ('null', '""', '[]', '{}')]) > 0
    FROM found
    UNION ALL
    SELECT eob_type, field, list_contains(meant, field)
    FROM (
        SELECT
            eob_type, meant,
            unnest(['submitted', 'allowed', 'provider paid', 'covered paid', 'beneficiary paid']) || ' amount' AS field
        FROM raw_claims LEFT JOIN meanings USING (source_file, entry_position)
    )
)
SELECT
    eob_type, field, count(*) AS resource_count, count(*) FILTER (populated) AS populated_count,
    populated_count / resource_count AS populated_percentage
FROM tests
GROUP BY 1, 2
