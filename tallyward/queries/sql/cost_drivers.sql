SELECT
    service_category, provider_id, provider_name, payer, count(*) AS total_claims,
    round(fsum(paid_amount), 6) AS total_paid, fsum(allowed_amount) AS total_allowed,
    avg(denial_flag) AS denial_rate, favg(paid_amount) AS avg_paid_per_claim,
    fsum(medicare_benchmark_amount) AS benchmark_total,
    coalesce(total_paid / nullif((SELECT fsum(paid_amount) FROM claims_benchmarked), 0), 0) AS paid_share,
    total_allowed - benchmark_total AS benchmark_variance_amount,
    benchmark_variance_amount / nullif(benchmark_total, 0) AS benchmark_variance_pct
FROM claims_benchmarked
WHERE service_category || provider_name || payer IS NOT NULL
GROUP BY 1, 2, 3, 4
