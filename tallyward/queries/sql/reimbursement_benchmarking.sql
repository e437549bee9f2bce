SELECT
    provider_id, provider_name, service_category, region, payer, count(*) AS total_claims,
    fsum(billed_amount) AS total_billed, fsum(allowed_amount) AS total_allowed, fsum(paid_amount) AS total_paid,
    fsum(medicare_benchmark_amount) AS medicare_benchmark_total,
    total_paid / nullif(total_billed, 0) AS paid_to_billed_rate,
    total_allowed / nullif(total_billed, 0) AS allowed_to_billed_rate,
    total_allowed - medicare_benchmark_total AS benchmark_variance_amount,
    benchmark_variance_amount / nullif(medicare_benchmark_total, 0) AS benchmark_variance_pct,
    CASE
        WHEN round(benchmark_variance_pct, 11) > 0.2 THEN 'Above benchmark'
        WHEN round(benchmark_variance_pct, 11) < -0.2 THEN 'Below benchmark'
        ELSE 'In range'
    END AS benchmark_flag
FROM claims_benchmarked
WHERE provider_name || service_category || region || payer IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
