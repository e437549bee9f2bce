-- The newest status report of each alias.
SELECT
    beneficiary_alias, entry_id, source_dataset, source_type, extraction_status,
    patient_resource_count, coverage_count, eob_count, error_text, updated_at
FROM extraction_log
QUALIFY row_number() OVER (PARTITION BY beneficiary_alias ORDER BY updated_at DESC, entry_id DESC) = 1
