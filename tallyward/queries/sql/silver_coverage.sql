SELECT
    source_file, entry_position, resource_id AS coverage_id,
    string_split(resource ->> '$.beneficiary.reference', '/')[-1] AS patient_id,
    resource ->> 'status' AS coverage_status,
    resource ->> '$.type.coding[0].code' AS coverage_type_code,
    resource ->> '$.type.coding[0].display' AS coverage_type_display,
    resource ->> '$.subscriber.reference' AS subscriber_reference,
    resource ->> '$.payor[0].reference' AS payor_reference,
    starts.day AS coverage_start, ends.day AS coverage_end, source_dataset, provenance_classification
FROM curated_resources
LEFT JOIN fhir_dates starts ON starts.text = (resource ->> '$.period.start')
LEFT JOIN fhir_dates ends ON ends.text = (resource ->> '$.period.end')
WHERE resource_type = 'Coverage'
