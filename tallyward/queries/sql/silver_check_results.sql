-- The Silver quality checks without their free-text details.
WITH checks(check_name, table_name, failure_count, kind) AS (
    SELECT 'duplicate_patient_ids', 'patient', count(patient_id), 'S'
    FROM (SELECT patient_id FROM silver_patient GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'duplicate_coverage_ids', 'coverage', count(coverage_id), 'S'
    FROM (SELECT coverage_id FROM silver_coverage GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'duplicate_eob_ids', 'claim_header', count(eob_id), 'S'
    FROM (SELECT eob_id FROM silver_claim_header GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'missing_patient_references', 'claim_header', count(*), 'S'
    FROM silver_claim_header WHERE patient_id IS NULL OR patient_id = ''
    UNION ALL SELECT 'missing_claim_types', 'claim_header', count(*), 'S'
    FROM silver_claim_header WHERE claim_type_code IS NULL
    UNION ALL SELECT 'invalid_service_periods', 'claim_header', count(*), 'S'
    FROM silver_claim_header WHERE service_end < service_start
    UNION ALL SELECT 'missing_provider_attribution', 'claim_header', count(*), 'W'
    FROM silver_claim_header ANTI JOIN silver_claim_provider USING (source_file, entry_position)
    UNION ALL SELECT 'unsupported_claim_types', 'claim_header', count(*), 'U'
    FROM silver_claim_header WHERE claim_type_code NOT IN ('PDE', 'CARRIER', 'OUTPATIENT')
    UNION ALL SELECT 'missing_service_codes', 'claim_line', count(*), 'W'
    FROM silver_claim_line WHERE service_code IS NULL
    UNION ALL SELECT 'claim_lines_without_any_financial_data', 'claim_line', count(*), 'W'
    FROM silver_claim_line ANTI JOIN silver_claim_line_financial USING (source_file, entry_position, item_index)
    UNION ALL SELECT 'claim_line_without_matching_eob', 'claim_line', count(*), 'S'
    FROM silver_claim_line ANTI JOIN silver_claim_header USING (eob_id)
    UNION ALL SELECT 'diagnosis_without_matching_eob', 'claim_diagnosis', count(*), 'S'
    FROM silver_claim_diagnosis ANTI JOIN silver_claim_header USING (eob_id)
    UNION ALL SELECT 'negative_financial_values', 'claim_line_financial', count(*), 'S'
    FROM silver_claim_line_financial WHERE amount < 0
    UNION ALL SELECT 'unknown_adjudication_codes', 'claim_line_financial', count(*), 'U'
    FROM silver_claim_line_financial WHERE mapping_status = 'unsupported'
)
SELECT
    check_name, table_name, record_count, failure_count,
    coalesce(failure_count / nullif(record_count, 0), 0) AS failure_percentage,
    CASE kind WHEN 'W' THEN 'completeness_warning' WHEN 'U' THEN 'unsupported_mapping' ELSE 'structural_error' END
        AS severity
FROM checks JOIN silver_row_counts USING (table_name)
