-- Provider activity, with money only from claims that have a single provider.
SELECT
    provider_identifier,
    provider_reference,
    provider_role_code,
    provider_role_display,
    provider_source,
    claim_type_code,
    claim_count,
    claim_line_count,
    patient_count,
    service_count,
    total_submitted_amount,
    total_allowed_amount,
    total_provider_paid_amount,
    total_covered_paid_amount,
    avg_provider_paid_amount,
    avg_covered_paid_amount
FROM gold_provider_reimbursement
ORDER BY claim_count DESC, provider_identifier, provider_reference
