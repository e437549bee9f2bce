SELECT
    forecast_month,
    max(forecast_value) FILTER (metric = 'total_paid') AS total_paid,
    max(forecast_value) FILTER (metric = 'total_claims') AS total_claims,
    max(forecast_value) FILTER (metric = 'pmpm') AS pmpm
FROM forecast_monthly_metrics
GROUP BY 1
