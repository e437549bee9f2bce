WITH observations(series, value) AS (
    SELECT 'patient_cost', total_cost_basis FROM gold_spending_concentration
    UNION ALL SELECT 'patient_claims', claim_count FROM gold_patient_utilization
    UNION ALL SELECT 'provider_claims', claim_count FROM gold_provider_population
),
ranges AS (
    SELECT
        series, least(15, greatest(5, floor(sqrt(count(*)))))::INT AS n,
        min(value) - 0.5 * (min(value) = max(value))::INT AS low,
        max(value) + 0.5 * (min(value) = max(value))::INT AS high
    FROM observations
    GROUP BY 1
),
bins AS (
    SELECT *, low + (bin_number - 1) * (high - low) / n AS bin_start, low + bin_number * (high - low) / n AS bin_end
    FROM (SELECT *, unnest(generate_series(1, n))::INT AS bin_number FROM ranges)
)
SELECT
    series, bin_number, bin_start, bin_end,
    count(*) FILTER (value + 1e-8 >= bin_start AND (value + 1e-8 < bin_end OR bin_number = n)) AS value_count
FROM bins JOIN observations USING (series)
GROUP BY ALL
