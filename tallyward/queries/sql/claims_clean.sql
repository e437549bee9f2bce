SELECT
    claim_id, row_id, member_id, provider_id, provider_name, service_date, paid_date,
    diagnosis_code, procedure_code, service_category, billed_amount,
    least(allowed_amount, billed_amount) AS allowed_amount,
    least(paid_amount * (1 - denial_flag), allowed_amount, billed_amount) AS paid_amount,
    member_responsibility, denial_flag, region, payer, member_months, medicare_benchmark_amount,
    date_trunc('month', service_date)::DATE AS service_month,
    date_trunc('month', paid_date)::DATE AS paid_month,
    1 AS claim_count,
    1 - denial_flag AS is_paid_claim
FROM typed_feed
WHERE claim_id IS NOT NULL AND member_id IS NOT NULL AND provider_id IS NOT NULL AND service_date IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY claim_id)
