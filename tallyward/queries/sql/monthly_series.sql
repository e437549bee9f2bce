-- The forecast metrics of each month, one per row.
SELECT
    service_month,
    unnest(['total_paid', 'total_claims', 'pmpm']) AS metric,
    unnest([total_paid, total_claims, pmpm]) AS value
FROM monthly_trends
