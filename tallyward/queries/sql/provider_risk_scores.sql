WITH measures AS (
    SELECT
        provider_id, provider_name, region, total_paid, coalesce(abs(benchmark_variance_pct), 0) AS deviation,
        unnest([1, 2, 3, 4, 5]) AS measure,
        unnest([25, 25, 20, 20, 10]) AS weight,
        unnest([average_cost_per_claim, denial_rate, pmpm_contribution, abs(benchmark_variance_pct), total_paid])
            AS value
    FROM provider_kpis
),
scaled AS (
    SELECT
        *,
        max(value) OVER peers - min(value) OVER peers AS width,
        CASE WHEN width > 1e-12 THEN (value - min(value) OVER peers) / width ELSE 0 END AS share
    FROM measures
    WINDOW peers AS (PARTITION BY measure)
),
scores AS (
    SELECT
        provider_id, provider_name, region, total_paid, deviation,
        CASE WHEN count(share) = 5 THEN round(fsum(weight * share)::DECIMAL(18, 9), 2)::DOUBLE END AS score
    FROM scaled
    GROUP BY ALL
)
SELECT
    provider_id, provider_name, region, score AS provider_risk_score,
    CASE WHEN score >= 70 THEN 'Critical' WHEN score >= 45 THEN 'High' WHEN score >= 25 THEN 'Moderate' ELSE 'Low' END
        AS provider_risk_tier,
    least(100 * deviation, 100) AS reimbursement_deviation_score,
    CASE
        WHEN round(deviation, 11) >= 0.35 THEN 'Critical'
        WHEN round(deviation, 11) >= 0.20 THEN 'High'
        WHEN round(deviation, 11) >= 0.10 THEN 'Moderate'
        ELSE 'Normal'
    END AS reimbursement_deviation_severity,
    (total_paid >= round(quantile_cont(total_paid, 0.9) OVER (), 7))::INT AS high_cost_provider_flag
FROM scores
