-- Claims, services, providers and money per patient.
SELECT
    patient_id,
    claim_count,
    claim_line_count,
    claim_type_count,
    unique_service_count,
    service_month_count,
    unique_provider_count,
    service_date_min,
    service_date_max,
    total_submitted_amount,
    total_allowed_amount,
    total_provider_paid_amount,
    total_covered_paid_amount,
    total_beneficiary_paid_amount
FROM gold_patient_utilization
ORDER BY claim_count DESC, patient_id
