SELECT
    provider_id, provider_name, service_category,
    count(*) AS claim_count, count(DISTINCT member_id) AS unique_members,
    fsum(paid_amount) AS total_paid, max(member_months) AS member_months,
    1000 * count(*) / nullif(max(member_months), 0) AS visits_per_1000_members, favg(paid_amount) AS cost_per_visit
FROM claims_clean
WHERE provider_name IS NOT NULL AND service_category IS NOT NULL
GROUP BY 1, 2, 3
