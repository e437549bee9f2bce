SELECT
    f.metric, step, count(*) AS forecast_count,
    avg(forecast_value - value) AS mean_error,
    avg(abs(forecast_value - value)) AS mean_absolute_error,
    avg(abs(forecast_value - value) / nullif(value, 0)) AS mean_absolute_pct_error
FROM rolling_forecasts f JOIN monthly_series a ON a.metric = f.metric AND a.service_month = f.forecast_month
WHERE value IS NOT NULL
GROUP BY 1, 2
