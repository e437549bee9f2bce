SELECT
    beneficiary_id, beneficiary_alias, extraction_status AS last_status, error_text AS last_error,
    (SELECT count(*) FROM extraction_log l WHERE l.beneficiary_alias = roster.beneficiary_alias) AS report_count
FROM (SELECT DISTINCT beneficiary_id, 'cms-sandbox-' || beneficiary_id AS beneficiary_alias
    FROM extraction_targets) roster
LEFT JOIN latest_reports USING (beneficiary_alias)
WHERE beneficiary_id IS NOT NULL AND extraction_status IS DISTINCT FROM 'completed'
