-- Every Bronze row with its resource and provenance, and whether de-duplication keeps it.
WITH listed AS (
    SELECT
        source_file, source_system, ingested_at, document IS NULL AS malformed,
        coalesce((document ->> 'resourceType') = 'Bundle', false) AS is_bundle,
        CASE WHEN is_bundle THEN document ->> 'id' END AS bundle_id,
        CASE
            WHEN NOT is_bundle THEN [json_object('resource', document)]
            WHEN json_array_length(document, '$.entry') > 0 THEN json_extract(document, '$.entry[*]')
            ELSE [NULL::JSON]
        END AS entries
    FROM fhir_documents
),
entries AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1)::INT - 1 AS entry_position
    FROM listed
),
described AS (
    SELECT
        source_file, entry_position, source_system, ingested_at, bundle_id,
        nullif(json_extract(entry, '$.resource'), 'null') AS resource,
        resource ->> 'resourceType' AS resource_type,
        resource ->> 'id' AS resource_id,
        coalesce(resource ->> '$.patient.reference', resource ->> '$.beneficiary.reference') AS patient_reference,
        CASE
            WHEN malformed THEN 'malformed_json'
            WHEN nullif(entry, 'null') IS NULL THEN 'empty_bundle_entry'
            WHEN resource IS NULL THEN 'missing_bundle_entry_resource'
            WHEN resource_type IS NULL THEN 'missing_resourceType'
            WHEN resource_type NOT IN ('Patient', 'Coverage', 'ExplanationOfBenefit') THEN 'unsupported_resourceType'
        END AS validation_error,
        from_json(json_extract(resource, '$.meta.tag'), '[{"system": "TEXT", "code": "TEXT"}]') AS tags
    FROM entries
)
SELECT
    * EXCLUDE (tags),
    validation_error IS NULL AS valid_resource,
    [tag.code FOR tag IN tags IF tag.system LIKE '%/source-dataset'][1] AS source_dataset,
    [tag.code FOR tag IN tags IF tag.system LIKE '%/provenance-classification'][1] AS provenance_classification,
    [tag.code FOR tag IN tags IF tag.system LIKE '%/beneficiary-alias'][1] AS beneficiary_alias,
    NOT valid_resource OR 1 = row_number() OVER (
        PARTITION BY source_system, source_dataset, resource_type, resource_id
        ORDER BY ingested_at, source_file, entry_position
    ) AS is_kept
FROM described
