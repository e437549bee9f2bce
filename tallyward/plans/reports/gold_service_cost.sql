-- Use and cost of each service or drug code.
SELECT
    claim_type_code,
    service_code_system,
    service_code,
    service_display,
    service_count,
    claim_count,
    patient_count,
    provider_claim_links,
    provider_count,
    total_submitted_amount,
    total_allowed_amount,
    total_provider_paid_amount,
    total_covered_paid_amount,
    total_beneficiary_paid_amount,
    avg_submitted_amount,
    avg_allowed_amount,
    avg_provider_paid_amount,
    avg_covered_paid_amount,
    total_part_d_plan_paid,
    total_part_d_patient_paid,
    total_drug_cost
FROM gold_service_cost
ORDER BY service_count DESC, service_code
