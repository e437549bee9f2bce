SELECT
    source_file, entry_position, diagnosis_index, eob_id, patient_id,
    (diagnosis ->> 'sequence')::INT AS diagnosis_sequence,
    diagnosis ->> '$.diagnosisCodeableConcept.coding[0].code' AS diagnosis_code,
    diagnosis ->> '$.diagnosisCodeableConcept.coding[0].display' AS diagnosis_display,
    diagnosis ->> '$.diagnosisCodeableConcept.coding[0].system' AS diagnosis_code_system,
    coalesce(array_to_string(diagnosis ->> '$.type[*].coding[*].code', '|'), '') AS diagnosis_type
FROM (
    SELECT
        source_file, entry_position, eob_id, patient_id,
        unnest(json_extract(resource, '$.diagnosis[*]')) AS diagnosis,
        generate_subscripts(json_extract(resource, '$.diagnosis[*]'), 1)::INT - 1 AS diagnosis_index
    FROM claim_documents
)
WHERE diagnosis != 'null'
