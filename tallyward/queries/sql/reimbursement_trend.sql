SELECT
    service_month, provider_id, provider_name, service_category, count(*) AS total_claims,
    fsum(billed_amount) AS total_billed, fsum(allowed_amount) AS total_allowed, fsum(paid_amount) AS total_paid,
    total_paid / nullif(total_billed, 0) AS paid_to_billed_rate,
    total_allowed / nullif(total_billed, 0) AS allowed_to_billed_rate,
    total_allowed / nullif(fsum(medicare_benchmark_amount), 0) - 1 AS benchmark_variance_pct
FROM claims_benchmarked
GROUP BY 1, 2, 3, 4
