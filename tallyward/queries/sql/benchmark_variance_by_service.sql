SELECT
    service_category, count(*) AS group_count,
    count(*) FILTER (benchmark_flag = 'Above benchmark') AS above_benchmark_count,
    avg(benchmark_variance_pct) AS avg_benchmark_variance_pct
FROM reimbursement_benchmarking
GROUP BY 1
