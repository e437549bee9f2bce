WITH patients AS (
    SELECT
        *,
        json_extract(resource, '$.address[*]') AS addresses,
        coalesce([a FOR a IN addresses IF (a ->> 'use') = 'home'][1], addresses[1]) AS address
    FROM curated_resources
    WHERE resource_type = 'Patient'
)
SELECT
    source_file, entry_position, resource_id AS patient_id, resource ->> 'gender' AS gender, day AS birth_date,
    coalesce((resource ->> 'deceasedBoolean') = 'true', false) OR (resource ->> 'deceasedDateTime') IS NOT NULL
        AS deceased_flag,
    address ->> 'state' AS state, address ->> 'postalCode' AS postal_code
FROM patients LEFT JOIN fhir_dates ON text = (resource ->> 'birthDate')
