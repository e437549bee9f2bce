-- Allowed against benchmark amounts, with gaps of more than a fifth flagged.
WITH compared AS (
    SELECT
        provider_id,
        provider_name,
        service_category,
        region,
        payer,
        count(*) AS total_claims,
        sum(billed_amount) AS total_billed,
        sum(allowed_amount) AS total_allowed,
        sum(paid_amount) AS total_paid,
        sum(medicare_benchmark_amount) AS medicare_benchmark_total
    FROM claims_clean
    GROUP BY ALL
)
SELECT
    *,
    try_divide(total_paid, total_billed) AS paid_to_billed_rate,
    try_divide(total_allowed, total_billed) AS allowed_to_billed_rate,
    total_allowed - medicare_benchmark_total AS benchmark_variance_amount,
    try_divide(benchmark_variance_amount, medicare_benchmark_total) AS benchmark_variance_pct,
    CASE
        WHEN round(benchmark_variance_pct, 12) > 0.2 THEN 'Above benchmark'
        WHEN round(benchmark_variance_pct, 12) < -0.2 THEN 'Below benchmark'
        ELSE 'In range'
    END AS benchmark_flag
FROM compared
ORDER BY benchmark_variance_amount DESC, provider_id
