WITH entries AS (
    SELECT
        provider_id, provider_name, region,
        unnest(['paid', 'benchmark_variance', 'risk', 'watchlist']) AS board,
        unnest([10, 12, 12, 15]) AS places,
        unnest([total_paid, round(benchmark_variance_pct, 11), provider_risk_score, provider_risk_score])
            AS metric_value
    FROM provider_kpis JOIN provider_risk_scores USING (provider_id, provider_name, region)
)
SELECT
    board,
    row_number() OVER (PARTITION BY board ORDER BY metric_value DESC, provider_id, provider_name, region)::INT
        AS position,
    provider_id, provider_name, region, metric_value
FROM entries
WHERE metric_value IS NOT NULL AND (board != 'watchlist' OR region IN ('Coastal', 'Highland'))
QUALIFY position <= places
