SELECT table_name AS report_name, row_count FROM gold_table_totals WHERE table_name != 'gold_quality_summary'
UNION ALL SELECT 'gold_quality_summary', count(*) FROM gold_quality_summary WHERE metric_name LIKE '%patient reference'
UNION ALL SELECT 'claims_summary_by_segment', count(*) FROM claims_summary_by_segment
UNION ALL SELECT 'monthly_trends', count(*) FROM monthly_trends
UNION ALL SELECT 'anomaly_threshold_candidates', count(*) FROM anomaly_threshold_candidates
UNION ALL SELECT 'provider_rank_risk', count(*) FROM provider_rank_risk
UNION ALL SELECT 'pmpm_by_segment', count(*) FROM pmpm_by_segment
UNION ALL SELECT 'reimbursement_trend', count(*) FROM reimbursement_trend
UNION ALL SELECT 'denial_analysis', count(*) FROM denial_analysis
UNION ALL SELECT 'provider_kpis', count(DISTINCT [provider_id, provider_name, region]) FROM claims_clean
UNION ALL SELECT 'utilization_summary', count(DISTINCT [service_month::TEXT, service_category]) FROM claims_clean
UNION ALL
SELECT 'reimbursement_benchmarking', count(DISTINCT [provider_id, provider_name, service_category, region, payer])
FROM claims_clean
