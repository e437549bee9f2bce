WITH measures AS (
    SELECT
        provider_id, provider_name, region, denial_rate, round(abs(benchmark_variance_pct), 11) AS deviation,
        unnest([1, 2, 3, 4]) AS measure,
        unnest([0.35, 0.20, 0.25, 0.20]) AS weight,
        unnest([round(average_cost_per_claim, 8), denial_rate, round(pmpm_contribution, 12), deviation]) AS value
    FROM provider_kpis
),
percentiles AS (
    SELECT
        *,
        (rank() OVER (PARTITION BY measure ORDER BY value NULLS LAST)
            + (count(*) OVER (PARTITION BY measure, value) - 1) / 2)
            / count(value) OVER (PARTITION BY measure) AS percentile
    FROM measures
),
scores AS (
    SELECT
        provider_id, provider_name, region, denial_rate, deviation,
        CASE WHEN count(value) = 4 THEN fsum(weight * percentile) END AS score
    FROM percentiles
    GROUP BY ALL
),
steps AS (
    SELECT *, coalesce(score - lag(score) OVER (ORDER BY score NULLS LAST) > 2e-15, true)::INT AS rises FROM scores
)
SELECT
    provider_id, provider_name, region, score AS efficiency_score,
    CASE WHEN score IS NOT NULL THEN sum(rises) OVER (ORDER BY score NULLS LAST) END::BIGINT AS efficiency_rank,
    CASE
        WHEN round(score, 12) >= 0.75 OR denial_rate >= 0.18 OR deviation >= 0.30 THEN 'High'
        WHEN round(score, 12) >= 0.55 THEN 'Medium'
        ELSE 'Low'
    END AS financial_risk
FROM steps
