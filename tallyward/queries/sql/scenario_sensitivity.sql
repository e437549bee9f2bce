SELECT
    provider_name, coalesce(fsum(paid_amount), 0) AS baseline_paid,
    0.05 * baseline_paid AS rate_impact, 0.10 * baseline_paid AS utilization_impact,
    (rate_impact + utilization_impact) / nullif((SELECT max(member_months) FROM claims_clean), 0)
        AS combined_pmpm_impact
FROM claims_clean
WHERE provider_name IS NOT NULL AND region IS NOT NULL
GROUP BY ROLLUP (provider_name)
