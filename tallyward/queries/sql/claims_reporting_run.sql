SELECT 'claims_benchmarked' AS table_name, count(*) AS row_count,
    fsum(paid_amount) AS control_total FROM claims_benchmarked
UNION ALL SELECT 'provider_service_benchmarks', count(*), NULL FROM provider_service_benchmarks
UNION ALL SELECT 'monthly_trends', count(*), fsum(total_paid) FROM monthly_trends
UNION ALL SELECT 'reimbursement_benchmarking', count(*), fsum(total_paid) FROM reimbursement_benchmarking
UNION ALL SELECT 'provider_kpis', count(*), fsum(total_paid) FROM provider_kpis
UNION ALL SELECT 'cost_drivers', count(*), fsum(total_paid) FROM cost_drivers
UNION ALL SELECT 'utilization_summary', count(*), fsum(total_paid) FROM utilization_summary
UNION ALL SELECT 'high_utilization_segments', count(*), fsum(total_paid) FROM high_utilization_segments
UNION ALL SELECT 'anomaly_review_queue', count(*), NULL FROM anomaly_findings
UNION ALL SELECT 'forecast_monthly_metrics', count(*), NULL FROM forecast_monthly_metrics
UNION ALL SELECT 'scenario_rate_change', count(*), fsum(simulated_paid_amount) FROM scenario_rate_change
UNION ALL SELECT 'scenario_utilization_change', count(*), fsum(simulated_paid_amount) FROM scenario_utilization_change
UNION ALL SELECT 'scenario_contract_change', count(*), fsum(simulated_paid_amount) FROM scenario_contract_change
UNION ALL SELECT 'scenario_benchmark_alignment', count(*), fsum(simulated_paid_amount) FROM scenario_benchmark_alignment
UNION ALL SELECT 'scenario_summary', count(*), fsum(simulated_paid_amount) FROM scenario_summary
UNION ALL
SELECT 'claims_summary_by_' || dimension, count(total_claims), fsum(total_paid)
FROM (SELECT unnest(['month', 'provider', 'procedure', 'diagnosis', 'region', 'payer', 'service_category'])
    AS dimension)
LEFT JOIN claims_summary_by_dimension USING (dimension)
GROUP BY dimension
