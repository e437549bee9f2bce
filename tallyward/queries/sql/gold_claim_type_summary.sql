SELECT
    claim_type_code, count(DISTINCT eob_id) AS claim_count, count(*) AS claim_line_count,
    count(DISTINCT patient_id) AS unique_patient_count,
    (SELECT count(DISTINCT provider) FROM provider_links p WHERE p.claim_type_code IS NOT DISTINCT
        FROM l.claim_type_code)
        AS unique_provider_count,
    sum(records)::BIGINT AS financial_record_count,
    min(service_date) AS service_date_min, max(service_date) AS service_date_max,
    coalesce(fsum(COLUMNS('(.*_amount)$')), 0) AS 'total_\1',
    favg(COLUMNS('^(submitted|allowed|provider_paid|covered_paid)_amount$')) AS 'avg_\1_per_line',
    coalesce(fsum(COLUMNS('(part_d_.*|drug_cost)')), 0) AS 'total_\1'
FROM priced_lines l
GROUP BY claim_type_code
