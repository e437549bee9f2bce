SELECT
    'High billed claim' AS anomaly_type, claim_id AS entity_id, billed_amount AS metric_value,
    (billed_amount - avg(billed_amount) OVER ()) / nullif(stddev_pop(billed_amount) OVER (), 0) AS z_score
FROM claims_benchmarked
QUALIFY round(z_score, 11) > 4
UNION ALL
SELECT
    'Provider financial risk', provider_id,
    fsum(allowed_amount) / nullif(fsum(medicare_benchmark_amount), 0) - 1 AS variance, NULL
FROM claims_benchmarked
GROUP BY provider_id, provider_name
HAVING sum(denial_flag) * 100 >= count(*) * 18 OR round(abs(variance), 11) >= 0.25
UNION ALL
SELECT 'Monthly PMPM spike', service_month::TEXT, value, z_score
FROM monthly_z_scores
WHERE metric = 'pmpm' AND round(abs(z_score), 11) > 2
