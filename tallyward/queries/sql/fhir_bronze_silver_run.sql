SELECT 'silver' AS section, table_name AS name, record_count AS value FROM silver_row_counts
UNION ALL SELECT 'silver', 'data_quality_results', count(*) FROM silver_check_results
UNION ALL SELECT 'bronze', 'fhir_resources', count(*) FROM unpacked_resources
UNION ALL SELECT 'bronze', 'ingestion_audit', count(*) FROM ingestion_counts
UNION ALL SELECT 'claim_count', claim_type_code, count(*) FROM silver_claim_header GROUP BY 2
UNION ALL SELECT 'line_item_count', claim_type_code, sum(line_item_count)::BIGINT FROM silver_claim_header GROUP BY 2
UNION ALL SELECT 'diagnosis_count', claim_type_code, sum(diagnosis_count)::BIGINT FROM silver_claim_header GROUP BY 2
UNION ALL SELECT 'summary', 'unknown_adjudication_code_count', count(DISTINCT [adjudication_code])
FROM silver_claim_line_financial WHERE mapping_status = 'unsupported'
