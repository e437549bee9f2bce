-- The amounts of every adjudication code per claim type.
SELECT
    claim_type_code,
    analytical_category,
    adjudication_code,
    adjudication_display,
    record_count,
    claim_count,
    claim_line_count,
    total_amount,
    avg_amount,
    median_amount,
    min_amount,
    max_amount
FROM gold_financial_components
ORDER BY claim_type_code NULLS LAST, total_amount DESC
