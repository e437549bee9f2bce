-- The member months without the columns that may come from any covering row.
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(service_start)), date_trunc('month', max(service_end)), INTERVAL 1 MONTH
    ))::DATE AS coverage_month
    FROM silver_claim_header
)
SELECT DISTINCT patient_id, coverage_month, coverage_type_code, true AS coverage_active_flag
FROM silver_coverage
JOIN months ON coverage_month BETWEEN date_trunc('month', coverage_start) AND coalesce(coverage_end, DATE '9999-12-31')
