WITH top_scenario AS (SELECT * FROM scenario_summary ORDER BY round(abs(dollar_impact), 6) DESC, scenario_name LIMIT 1),
next_month AS (SELECT * FROM forecast_by_month ORDER BY forecast_month LIMIT 1),
leaders AS (SELECT * FROM provider_leaderboards WHERE position = 1)
SELECT
    service_month AS latest_month, total_paid, total_claims, pmpm, denial_rate,
    total_paid / nullif(lag(total_paid) OVER (ORDER BY service_month), 0) - 1 AS paid_change,
    (SELECT total_paid FROM next_month) AS next_paid_forecast,
    (SELECT pmpm FROM next_month) AS next_pmpm_forecast,
    (SELECT provider_id FROM leaders WHERE board = 'paid') AS top_paid_provider_id,
    (SELECT provider_id FROM leaders WHERE board = 'risk') AS highest_risk_provider_id,
    (SELECT metric_value FROM leaders WHERE board = 'risk') AS highest_risk_score,
    (SELECT count(*) FROM provider_risk_scores WHERE provider_risk_tier IN ('Critical', 'High'))
        AS high_risk_provider_count,
    (SELECT max(paid_share) FROM cost_drivers) AS top_driver_paid_share,
    (SELECT count(*) FROM reimbursement_benchmarking WHERE benchmark_flag = 'Above benchmark') AS above_benchmark_count,
    (SELECT count(*) FROM anomaly_findings WHERE severity = 'High') AS high_anomaly_count,
    (SELECT scenario_name FROM top_scenario) AS top_scenario_name,
    (SELECT dollar_impact FROM top_scenario) AS top_scenario_impact
FROM monthly_trends
ORDER BY service_month DESC
LIMIT 1
