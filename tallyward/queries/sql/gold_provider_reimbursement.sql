SELECT
    provider_identifier, provider_reference, provider_role_code, provider_role_display, provider_source,
    p.claim_type_code,
    count(DISTINCT p.eob_id) AS claim_count,
    count(DISTINCT [l.eob_id, line_number::TEXT]) FILTER (item_index IS NOT NULL) AS claim_line_count,
    count(DISTINCT p.patient_id) AS patient_count, count(DISTINCT service_code) AS service_count,
    coalesce(fsum(if(is_sole, COLUMNS('^((submitted|allowed|provider_paid|covered_paid)_amount)$'), NULL)), 0)
        AS 'total_\1',
    favg(if(is_sole, COLUMNS('^((provider_paid|covered_paid)_amount)$'), NULL)) AS 'avg_\1'
FROM provider_links p LEFT JOIN silver_claim_line l USING (source_file, entry_position)
GROUP BY 1, 2, 3, 4, 5, 6
