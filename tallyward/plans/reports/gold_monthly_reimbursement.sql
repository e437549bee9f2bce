-- Volume and each kind of payment per month and claim type.
SELECT
    service_month,
    claim_type_code,
    claim_count,
    claim_line_count,
    unique_service_count,
    total_submitted_amount,
    total_allowed_amount,
    total_provider_paid_amount,
    total_covered_paid_amount,
    total_beneficiary_paid_amount,
    total_part_d_plan_paid,
    total_part_d_patient_paid,
    total_drug_cost
FROM gold_monthly_reimbursement
ORDER BY service_month NULLS LAST, claim_count DESC, claim_type_code
