WITH teams AS (
    SELECT source_file, entry_position, list_distinct(list(provider)) AS providers FROM provider_links GROUP BY ALL
)
SELECT
    claim_type_code, service_code_system, service_code, service_display,
    count(*) AS service_count, count(DISTINCT eob_id) AS claim_count, count(DISTINCT patient_id) AS patient_count,
    coalesce(sum(len(providers)), 0)::BIGINT AS provider_claim_links,
    len(list_distinct(flatten(list(providers)))) AS provider_count,
    coalesce(fsum(COLUMNS('^((submitted|allowed|.*_paid)_amount)$')), 0) AS 'total_\1',
    favg(COLUMNS('^((submitted|allowed|provider_paid|covered_paid)_amount)$')) AS 'avg_\1',
    coalesce(fsum(COLUMNS('(part_d_.*|drug_cost)')), 0) AS 'total_\1'
FROM priced_lines LEFT JOIN teams USING (source_file, entry_position)
GROUP BY 1, 2, 3, 4
