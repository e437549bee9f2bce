SELECT
    service_month, count(*) AS category_count,
    coalesce(sum(visits_per_1000_members), 0) AS visits_per_1000_members,
    avg(cost_per_visit) AS cost_per_visit, coalesce(sum(pmpm), 0) AS pmpm
FROM utilization_summary
GROUP BY 1
