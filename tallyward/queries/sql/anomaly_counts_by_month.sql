SELECT service_month, count(*) AS anomaly_count, count(*) FILTER (severity = 'High') AS high_severity_count
FROM anomaly_findings
WHERE service_month IS NOT NULL
GROUP BY 1
