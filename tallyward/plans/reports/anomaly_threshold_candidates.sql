-- Every claim, provider and month beyond the fixed anomaly thresholds.
WITH claims AS (
    SELECT
        claim_id,
        billed_amount,
        try_divide(
            billed_amount - (SELECT avg(billed_amount) FROM claims_clean),
            (SELECT if(min(billed_amount) < max(billed_amount), stddev_pop(billed_amount), 0) FROM claims_clean)
        ) AS z_score
    FROM claims_clean
),
providers AS (
    SELECT
        provider_id,
        avg(denial_flag) AS denial_rate,
        try_divide(sum(allowed_amount), sum(medicare_benchmark_amount)) - 1 AS variance
    FROM claims_clean
    GROUP BY provider_id, provider_name
),
rates AS (
    SELECT service_month, round(try_divide(sum(paid_amount), max(member_months)), 10) AS pmpm
    FROM claims_clean
    GROUP BY service_month
),
months AS (
    SELECT
        *,
        try_divide(
            pmpm - (SELECT avg(pmpm) FROM rates),
            (SELECT if(min(pmpm) < max(pmpm), stddev_pop(pmpm), 0) FROM rates)
        ) AS z_score
    FROM rates
)
SELECT 'High billed claim' AS anomaly_type, claim_id AS entity_id, billed_amount AS metric_value, z_score
FROM claims
WHERE z_score > 4 + 1e-12
UNION ALL
SELECT 'Provider financial risk', provider_id, variance, NULL
FROM providers
WHERE denial_rate >= 0.18 OR abs(variance) >= 0.25 - 1e-12
UNION ALL
SELECT 'Monthly PMPM spike', string(service_month), pmpm, z_score
FROM months
WHERE abs(z_score) > 2 + 1e-12
ORDER BY anomaly_type, metric_value DESC, entity_id
