WITH entries AS (
    SELECT
        'all_scenarios' AS board, 15 AS places, scenario_type, provider_id, provider_name, service_category,
        dollar_impact AS impact
    FROM simulated_services
    UNION ALL
    SELECT 'rate_plus_utilization', 12, NULL, provider_id, provider_name, NULL, fsum(dollar_impact)
    FROM simulated_services
    WHERE scenario_type IN ('rate_change', 'utilization_change') AND provider_name IS NOT NULL
    GROUP BY provider_id, provider_name
    UNION ALL
    SELECT 'benchmark_variance', 12, scenario_type, provider_id, provider_name, service_category,
        benchmark_variance_impact
    FROM scenario_benchmark_alignment
)
SELECT
    board,
    row_number() OVER (
        PARTITION BY board
        ORDER BY round(abs(impact), 6) DESC, scenario_type, provider_id, provider_name NULLS FIRST,
        service_category NULLS FIRST
    )::INT AS position,
    scenario_type, provider_id, provider_name, service_category, impact
FROM entries
QUALIFY position <= places
