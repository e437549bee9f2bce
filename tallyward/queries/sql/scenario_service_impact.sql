WITH summed AS (
    SELECT
        scenario_type, service_category, scenario_name,
        sum(total_claims)::BIGINT AS total_claims, max(member_months) AS member_months,
        fsum(COLUMNS('^baseline_|^simulated_'))
    FROM simulated_services
    GROUP BY 1, 2, 3
)
SELECT
    *,
    simulated_paid_amount - baseline_paid_amount AS dollar_impact,
    dollar_impact / nullif(baseline_paid_amount, 0) AS percent_impact,
    dollar_impact / nullif(member_months, 0) AS pmpm_impact,
    simulated_benchmark_variance - baseline_benchmark_variance AS benchmark_variance_impact
FROM summed
