-- Covered months per patient and coverage type.
SELECT
    patient_id,
    coverage_month,
    coverage_type_code,
    coverage_active_flag,
    source_coverage_id,
    source_dataset
FROM gold_member_months
ORDER BY coverage_month, patient_id, coverage_type_code
