-- How far each month's paid amount, PMPM and denial rate lie from those of the other months.
SELECT
    *,
    (value - avg(value) OVER (PARTITION BY metric)) / nullif(stddev_pop(value) OVER (PARTITION BY metric), 0) AS z_score
FROM (
    SELECT
        service_month,
        unnest(['total_paid', 'pmpm', 'denial_rate']) AS metric,
        unnest([total_paid, pmpm, denial_rate]) AS value
    FROM monthly_trends
)
