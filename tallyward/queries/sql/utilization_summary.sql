SELECT
    service_month, service_category,
    count(*) AS claim_count, count(*) AS visits, count(DISTINCT member_id) AS unique_members,
    max(member_months) AS member_months, fsum(paid_amount) AS total_paid, fsum(allowed_amount) AS total_allowed,
    visits / unique_members AS claims_per_member,
    1000 * visits / nullif(max(member_months), 0) AS visits_per_1000_members,
    total_paid / visits AS cost_per_visit, total_paid / unique_members AS cost_per_member,
    total_paid / nullif(max(member_months), 0) AS pmpm
FROM claims_clean
WHERE service_category IS NOT NULL
GROUP BY 1, 2
