-- Volume and money per claim type.
SELECT
    claim_type_code,
    claim_count,
    claim_line_count,
    unique_patient_count,
    unique_provider_count,
    financial_record_count,
    service_date_min,
    service_date_max,
    total_submitted_amount,
    total_allowed_amount,
    total_provider_paid_amount,
    total_covered_paid_amount,
    total_beneficiary_paid_amount,
    total_deductible_amount,
    total_coinsurance_amount,
    total_noncovered_amount,
    avg_submitted_per_line,
    avg_allowed_per_line,
    avg_provider_paid_per_line,
    avg_covered_paid_per_line,
    total_part_d_plan_paid,
    total_part_d_patient_paid,
    total_drug_cost
FROM gold_claim_type_summary
ORDER BY claim_count DESC, claim_type_code
