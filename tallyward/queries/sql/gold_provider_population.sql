WITH per_link AS (
    SELECT
        provider, provider_role_code, provider_source, p.patient_id, p.eob_id, line_keys, service_codes,
        CASE WHEN is_sole THEN cost_basis_amount::DECIMAL(24, 8) END AS cost
    FROM provider_links p
    LEFT JOIN gold_high_cost_claims USING (source_file, entry_position)
    LEFT JOIN (
        SELECT source_file, entry_position, list([eob_id, line_number::TEXT]) AS line_keys,
            list(service_code) AS service_codes
        FROM silver_claim_line
        GROUP BY ALL
    ) USING (source_file, entry_position)
)
SELECT
    provider AS provider_identifier, provider_role_code AS provider_role, provider_source,
    count(DISTINCT patient_id) AS patient_count, count(DISTINCT eob_id) AS claim_count,
    len(list_distinct(flatten(list(line_keys)))) AS claim_line_count,
    len(list_distinct(flatten(list(service_codes)))) AS unique_service_count,
    sum(cost)::DOUBLE AS attributable_cost_basis_total,
    sum(cost) / nullif(claim_count, 0) AS average_cost_per_claim,
    sum(cost) / nullif(patient_count, 0) AS average_cost_per_patient,
    cume_dist() OVER (ORDER BY claim_count) AS provider_volume_percentile,
    cume_dist() OVER (ORDER BY sum(cost) NULLS FIRST) AS provider_cost_percentile
FROM per_link
GROUP BY 1, 2, 3
