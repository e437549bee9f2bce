-- Reimbursement rates and benchmark variance by month, provider and service category.
SELECT
    service_month,
    provider_id,
    provider_name,
    service_category,
    count(*) AS total_claims,
    sum(billed_amount) AS total_billed,
    sum(allowed_amount) AS total_allowed,
    sum(paid_amount) AS total_paid,
    try_divide(total_paid, total_billed) AS paid_to_billed_rate,
    try_divide(total_allowed, total_billed) AS allowed_to_billed_rate,
    try_divide(total_allowed, sum(medicare_benchmark_amount)) - 1 AS benchmark_variance_pct
FROM claims_clean
GROUP BY service_month, provider_id, provider_name, service_category
ORDER BY service_month, benchmark_variance_pct DESC, provider_id
