SELECT
    date_trunc('month', service_date)::DATE AS service_month, claim_type_code,
    count(DISTINCT eob_id) AS claim_count, count(*) AS claim_line_count,
    count(DISTINCT service_code) AS unique_service_count,
    coalesce(fsum(COLUMNS('^((submitted|allowed|.*_paid)_amount|part_d_.*|drug_cost)$')), 0) AS 'total_\1'
FROM priced_lines
GROUP BY 1, 2
