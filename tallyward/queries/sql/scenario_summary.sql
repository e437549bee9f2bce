WITH placed AS (
    SELECT
        *,
        row_number() OVER (ORDER BY risk_rank, provider_id, provider_name NULLS FIRST, service_category NULLS FIRST)
            AS place
    FROM simulated_services
)
SELECT
    CASE scenario_type
        WHEN 'rate_change' THEN 'Rate Change +5%'
        WHEN 'utilization_change' THEN 'Utilization +10%'
        WHEN 'provider_contract_change' THEN 'Top Provider Contract -5%'
        ELSE 'Medicare Benchmark Alignment'
    END AS scenario_name,
    fsum(baseline_paid_amount) AS baseline_paid_amount,
    fsum(simulated_paid_amount) AS simulated_paid_amount,
    fsum(dollar_impact) AS dollar_impact,
    coalesce(fsum(dollar_impact) / nullif(fsum(baseline_paid_amount), 0), 0) AS percent_impact,
    coalesce(fsum(dollar_impact) / nullif(max(member_months), 0), 0) AS pmpm_impact,
    fsum(benchmark_variance_impact) AS benchmark_variance_impact,
    first(provider_name ORDER BY place) AS top_affected_provider,
    first(provider_id ORDER BY place) AS top_affected_provider_id,
    first(dollar_impact ORDER BY place) AS top_provider_dollar_impact
FROM placed
GROUP BY scenario_type
