WITH team AS (
    SELECT * FROM (
        SELECT source_file, entry_position, eob_id, patient_id,
            unnest(json_extract(resource, '$.careTeam[*]')) AS member
        FROM claim_documents
    )
    WHERE member != 'null'
)
SELECT
    source_file, entry_position, eob_id, patient_id,
    member ->> '$.provider.identifier.value' AS provider_identifier,
    member ->> '$.provider.reference' AS provider_reference,
    member ->> '$.role.coding[0].code' AS provider_role_code,
    member ->> '$.role.coding[0].display' AS provider_role_display,
    'careTeam.provider' AS provider_source
FROM team
UNION ALL
SELECT
    source_file, entry_position, eob_id, patient_id,
    resource ->> '$.provider.identifier.value' AS identifier, resource ->> '$.provider.reference' AS reference, NULL,
    NULL,
    'ExplanationOfBenefit.provider.' || if(identifier IS NULL, 'reference', 'identifier')
FROM claim_documents ANTI JOIN team USING (source_file, entry_position)
WHERE identifier IS NOT NULL OR reference IS NOT NULL
