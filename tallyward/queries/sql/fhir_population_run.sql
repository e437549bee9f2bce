SELECT 'gold' AS layer, * FROM gold_table_totals
UNION ALL SELECT 'bronze', 'bronze_deduplicated', count(*), NULL FROM bronze_deduplicated
UNION ALL SELECT 'bronze', 'bronze_ingestion_audit', count(*), NULL FROM ingestion_counts
UNION ALL SELECT 'manifest', 'beneficiary_manifest', count(*), NULL FROM beneficiary_manifest
UNION ALL SELECT 'silver', 'silver_quality_checks', count(*), NULL FROM silver_check_results
UNION ALL
SELECT
    'silver', 'silver_' || table_name, record_count,
    CASE WHEN table_name = 'claim_line' THEN (SELECT fsum(submitted_amount) FROM silver_claim_line) END
FROM silver_row_counts
