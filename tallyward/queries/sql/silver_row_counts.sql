-- The size of each Silver table.
SELECT 'patient' AS table_name, count(*) AS record_count FROM silver_patient
UNION ALL SELECT 'coverage', count(*) FROM silver_coverage
UNION ALL SELECT 'claim_header', count(*) FROM silver_claim_header
UNION ALL SELECT 'claim_line', count(*) FROM silver_claim_line
UNION ALL SELECT 'claim_line_financial', count(*) FROM silver_claim_line_financial
UNION ALL SELECT 'claim_diagnosis', count(*) FROM silver_claim_diagnosis
UNION ALL SELECT 'claim_provider', count(*) FROM silver_claim_provider
