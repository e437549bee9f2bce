SELECT
    forecast_month, metric, forecast_value,
    '3-month rolling average + exponential smoothing' AS method, n AS lookback_months
FROM rolling_forecasts
WHERE origin = (SELECT max(service_month) FROM monthly_trends)
