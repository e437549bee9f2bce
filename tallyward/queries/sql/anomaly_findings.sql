-- The review queue without its free-text rationale.
SELECT
    'High billed claim' AS anomaly_type, 'claim' AS entity_type, claim_id AS entity_id, service_month,
    'billed_amount' AS metric, billed_amount AS metric_value, severity
FROM anomaly_claims
UNION ALL
SELECT 'Provider financial risk', 'provider', provider_id, NULL, 'composite_provider_risk', efficiency_score,
    financial_risk
FROM provider_kpis JOIN provider_efficiency USING (provider_id, provider_name, region)
QUALIFY round((denial_rate - avg(denial_rate) OVER ()) / nullif(stddev_pop(denial_rate) OVER (), 0), 11) > 2
    OR round(abs(benchmark_variance_pct), 11) > 0.25
    OR financial_risk = 'High'
UNION ALL
SELECT
    'Monthly trend break', 'month', service_month::TEXT, service_month, metric, value,
    CASE WHEN round(abs(z_score), 11) > 2.5 THEN 'High' ELSE 'Medium' END
FROM monthly_z_scores
WHERE round(abs(z_score), 11) > 2
