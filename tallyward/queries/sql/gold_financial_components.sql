SELECT
    claim_type_code, analytical_category, adjudication_code, adjudication_display,
    count(*) AS record_count, count(DISTINCT eob_id) AS claim_count,
    count(DISTINCT [eob_id, line_number::TEXT]) AS claim_line_count,
    coalesce(fsum(amount), 0) AS total_amount, favg(amount) AS avg_amount,
    list(amount ORDER BY amount NULLS LAST)[(count(amount) + 1) // 2] AS median_amount,
    min(amount) AS min_amount, max(amount) AS max_amount
FROM silver_claim_line_financial
GROUP BY 1, 2, 3, 4
