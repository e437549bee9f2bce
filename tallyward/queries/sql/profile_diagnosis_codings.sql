WITH diagnoses AS (
    SELECT
        source_file, entry_position, resource ->> 'id' AS eob_id, eob_type,
        unnest(json_extract(resource, '$.diagnosis[*]')) AS diagnosis,
        generate_subscripts(json_extract(resource, '$.diagnosis[*]'), 1)::INT - 1 AS diagnosis_index
    FROM raw_claims
)
SELECT
    * EXCLUDE (diagnosis, coding),
    (diagnosis ->> 'sequence')::INT AS diagnosis_sequence,
    nullif(array_to_string(list_sort([c FOR c IN (diagnosis ->> '$.type[*].coding[*].code') IF c != '']), '|'), '')
        AS diagnosis_type,
    coding ->> 'system' AS code_system, coding ->> 'code' AS code,
    coding ->> 'display' AS code_display, coding ->> 'version' AS code_version
FROM (SELECT *, unnest(json_extract(diagnosis, '$.diagnosisCodeableConcept.coding[*]')) AS coding FROM diagnoses)
WHERE coding != 'null'
