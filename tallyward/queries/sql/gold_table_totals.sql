-- The size and the submitted total of each Gold table.
SELECT 'gold_claim_type_summary' AS table_name, count(*) AS row_count, fsum(total_submitted_amount) AS control_total
FROM gold_claim_type_summary
UNION ALL SELECT 'gold_service_cost', count(*), fsum(total_submitted_amount) FROM gold_service_cost
UNION ALL SELECT 'gold_provider_reimbursement', count(*), fsum(total_submitted_amount) FROM gold_provider_reimbursement
UNION ALL SELECT 'gold_patient_utilization', count(*), fsum(total_submitted_amount) FROM gold_patient_utilization
UNION ALL SELECT 'gold_monthly_reimbursement', count(*), fsum(total_submitted_amount) FROM gold_monthly_reimbursement
UNION ALL SELECT 'gold_pmpm', count(*), fsum(total_submitted_amount) FROM gold_pmpm
UNION ALL SELECT 'gold_financial_components', count(*), NULL FROM gold_financial_components
UNION ALL SELECT 'gold_high_cost_claims', count(*), NULL FROM gold_high_cost_claims
UNION ALL SELECT 'gold_member_months', count(*), NULL FROM covered_months
UNION ALL SELECT 'gold_spending_concentration', count(*), NULL FROM gold_spending_concentration
UNION ALL SELECT 'gold_provider_population', count(*), NULL FROM gold_provider_population
UNION ALL SELECT 'gold_quality_summary', count(*), NULL FROM gold_quality_summary
