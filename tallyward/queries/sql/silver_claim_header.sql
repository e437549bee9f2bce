SELECT
    source_file, entry_position, eob_id, patient_id, resource ->> 'status' AS claim_status, claim_type_code,
    coalesce(
        [c FOR c IN type_codings IF (c ->> 'code') = claim_type_code][1] ->> 'display', type_codings[1] ->> 'display'
    ) AS claim_type_display,
    starts.day AS service_start, ends.day AS service_end, (ends.day - starts.day + 1)::INT AS service_duration_days,
    coalesce(resource ->> '$.provider.reference', resource ->> '$.provider.identifier.value') AS provider_reference,
    resource ->> '$.insurance[0].coverage.reference' AS coverage_reference,
    coalesce(json_array_length(resource, '$.diagnosis'), 0)::INT AS diagnosis_count,
    coalesce(json_array_length(resource, '$.item'), 0)::INT AS line_item_count,
    (resource ->> '$.payment.amount.value')::DOUBLE AS claim_payment_amount
FROM claim_documents
LEFT JOIN fhir_dates starts ON starts.text = (resource ->> '$.billablePeriod.start')
LEFT JOIN fhir_dates ends ON ends.text = (resource ->> '$.billablePeriod.end')
