WITH tested AS (
    SELECT
        *,
        coalesce((billed_amount - avg(billed_amount) OVER ()) / nullif(stddev_pop(billed_amount) OVER (), 0), 0)
            AS z_score,
        quantile_cont(billed_amount, 0.25) OVER () AS q1,
        quantile_cont(billed_amount, 0.75) OVER () AS q3
    FROM claims_clean
)
SELECT
    claim_id, provider_id, service_month, billed_amount, z_score,
    CASE WHEN round(z_score, 11) > 5 THEN 'High' ELSE 'Medium' END AS severity
FROM tested
WHERE round(z_score, 11) > 4 OR billed_amount NOT BETWEEN round(q1 - 3 * (q3 - q1), 8) AND round(q3 + 3 * (q3 - q1), 8)
ORDER BY billed_amount DESC, row_id, claim_id
LIMIT 150
