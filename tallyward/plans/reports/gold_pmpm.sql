-- Each kind of payment per covered member per month.
SELECT
    service_month,
    claim_type_code,
    member_months,
    claim_count,
    total_submitted_amount,
    total_allowed_amount,
    total_provider_paid_amount,
    total_covered_paid_amount,
    total_beneficiary_paid_amount,
    total_part_d_plan_paid,
    total_part_d_patient_paid,
    total_drug_cost,
    pmpm_submitted,
    pmpm_allowed,
    pmpm_provider_paid,
    pmpm_covered_paid,
    pmpm_part_d_plan_paid,
    pmpm_part_d_patient_paid,
    pmpm_drug_cost
FROM gold_pmpm
ORDER BY service_month NULLS LAST, pmpm_submitted DESC, claim_type_code
