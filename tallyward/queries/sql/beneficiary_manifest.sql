WITH coverages AS (
    SELECT patient_id, count(*) AS coverage_rows, min(source_dataset) AS dataset,
        min(provenance_classification) AS origin
    FROM silver_coverage GROUP BY 1
),
claims AS (
    SELECT
        patient_id, count(*) AS claim_rows,
        coalesce(string_agg(DISTINCT claim_type_code, '|' ORDER BY claim_type_code), '') AS claim_types,
        min(service_start) AS service_date_min, max(service_end) AS service_date_max
    FROM silver_claim_header GROUP BY 1
),
lines AS (SELECT patient_id, count(*) AS line_rows FROM silver_claim_line GROUP BY 1)
SELECT
    source_file, entry_position, patient_id AS beneficiary_alias, 1::BIGINT AS patient_resource_count,
    coalesce(coverage_rows, 0) AS coverage_count, coalesce(claim_rows, 0) AS eob_count,
    coalesce(line_rows, 0) AS claim_line_count, claim_types, service_date_min, service_date_max,
    dataset AS source_dataset, origin AS source_type, 'completed' AS extraction_status
FROM silver_patient
LEFT JOIN coverages USING (patient_id) LEFT JOIN claims USING (patient_id) LEFT JOIN lines USING (patient_id)
