SELECT
    service_month, payer, region, service_category,
    count(*) AS total_claims, count(DISTINCT member_id) AS unique_members,
    max(member_months) AS member_months, fsum(paid_amount) AS total_paid,
    total_paid / nullif(max(member_months), 0) AS pmpm,
    1000 * total_claims / nullif(max(member_months), 0) AS visits_per_1000_members
FROM claims_clean
GROUP BY 1, 2, 3, 4
