-- The three-month forecast from every month, with the smoothed level written as a weighted sum.
WITH aged AS (
    SELECT
        origin.service_month AS origin, metric, value,
        row_number() OVER (PARTITION BY origin.service_month, metric ORDER BY past.service_month DESC) AS age,
        count(*) OVER (PARTITION BY origin.service_month, metric) AS n
    FROM monthly_trends origin JOIN monthly_series past ON past.service_month <= origin.service_month
    WHERE value IS NOT NULL
),
fitted AS (
    SELECT
        origin, metric, n,
        sum(value * pow(0.65, age - 1) * CASE WHEN age = n THEN 1 ELSE 0.35 END) AS level,
        avg(value) FILTER (age <= 3) AS baseline,
        (arg_min(value, age) - arg_max(value, age) FILTER (age <= 6)) / greatest(least(n, 6) - 1, 1) AS slope
    FROM aged
    GROUP BY 1, 2, 3
)
SELECT
    origin, metric, n, step, (origin + to_months(step))::DATE AS forecast_month,
    greatest(0, 0.55 * level + 0.45 * baseline + step * slope) AS forecast_value
FROM (SELECT *, unnest([1, 2, 3]) AS step FROM fitted)
