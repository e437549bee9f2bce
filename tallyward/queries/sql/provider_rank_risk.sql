WITH measures AS (
    SELECT
        provider_id, provider_name, region,
        round(fsum(paid_amount), 6) AS paid,
        round(paid / count(*), 8) AS cost,
        sum(denial_flag) / count(*) AS denial,
        round(paid / nullif(max(member_months), 0), 12) AS pmpm,
        round(abs(fsum(allowed_amount) / nullif(fsum(medicare_benchmark_amount), 0) - 1), 11) AS deviation
    FROM claims_benchmarked
    GROUP BY 1, 2, 3
),
ranks AS (
    SELECT
        provider_id, provider_name, region,
        percent_rank() OVER (ORDER BY cost) AS cost_rank,
        percent_rank() OVER (ORDER BY denial) AS denial_rank,
        percent_rank() OVER (ORDER BY pmpm NULLS FIRST) AS pmpm_rank,
        percent_rank() OVER (ORDER BY deviation NULLS FIRST) AS benchmark_rank,
        percent_rank() OVER (ORDER BY paid) AS paid_rank,
        (25 * cost_rank + 25 * denial_rank + 20 * pmpm_rank + 20 * benchmark_rank + 10 * paid_rank)::DECIMAL(18, 10)
            AS raw
    FROM measures
)
SELECT
    * EXCLUDE (raw),
    round(raw, 2)::DOUBLE AS provider_risk_score,
    CASE WHEN raw >= 70 THEN 'Critical' WHEN raw >= 45 THEN 'High' WHEN raw >= 25 THEN 'Moderate' ELSE 'Low' END
        AS provider_risk_tier
FROM ranks
