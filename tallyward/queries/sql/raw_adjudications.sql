-- The item adjudications of the raw claims, with the code that profiling gives each.
SELECT
    source_file, entry_position, eob_type, (adjudication ->> '$.amount.value') IS NOT NULL AS has_amount,
    [c FOR c IN json_extract(adjudication, '$.category.coding[*]') IF (c ->> 'code') != ''] AS codings,
    coalesce(
        [
            c FOR c IN codings IF list_contains(known, c ->> 'code')
            OR regexp_matches(c ->> 'system', '(/fhir/CodeSystem/Adjudication|/resources/codesystem/adjudication)$')
        ][1] ->> 'code',
        codings[1] ->> 'code',
        '<missing>'
    ) AS adjudication_code
FROM (
    SELECT
        source_file, entry_position, eob_type,
        unnest(json_extract(resource, '$.item[*].adjudication[*]')) AS adjudication,
        (SELECT list(adjudication_code) FROM adjudication_codes) AS known
    FROM raw_claims
)
WHERE adjudication != 'null'
