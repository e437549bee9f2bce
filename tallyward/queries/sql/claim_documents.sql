-- Each curated claim with its JSON, its ids and its type.
SELECT
    source_file, entry_position, resource, resource_id AS eob_id,
    string_split(resource ->> '$.patient.reference', '/')[-1] AS patient_id,
    json_extract(resource, '$.type.coding[*]') AS type_codings,
    coalesce(
        [c FOR c IN type_codings IF (c ->> 'system') LIKE '%/codesystem/eob-type'][1] ->> 'code',
        [c FOR c IN type_codings IF (c ->> 'code') IN ('PDE', 'CARRIER', 'OUTPATIENT')][1] ->> 'code',
        type_codings[1] ->> 'code'
    ) AS claim_type_code
FROM curated_resources
WHERE resource_type = 'ExplanationOfBenefit'
