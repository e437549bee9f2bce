SELECT 'gold_table_counts' AS section, table_name AS name, row_count::DOUBLE AS value FROM gold_table_totals
UNION ALL SELECT 'claim_types', claim_type_code, claim_count FROM gold_claim_type_summary
UNION ALL SELECT 'service_code_systems', service_code_system, count(*) FROM silver_claim_line GROUP BY 2
UNION ALL SELECT 'quality', metric_name, coalesce(sum(numerator) / nullif(sum(denominator), 0), 0)
FROM gold_quality_summary GROUP BY 2
UNION ALL SELECT 'summary', 'resource_count', count(*) FROM unpacked_resources
UNION ALL SELECT 'summary', 'unique_service_codes', count(DISTINCT service_code) FROM silver_claim_line
UNION ALL SELECT 'summary', 'high_cost_claim_count', count(*) FROM gold_high_cost_claims WHERE high_cost_flag
UNION ALL SELECT 'summary', 'unsupported_financial_code_count', count(*)
FROM silver_claim_line_financial WHERE mapping_status = 'unsupported'
