-- Visits and cost per member and per visit, by month and service category.
WITH usage AS (
    SELECT
        service_month,
        service_category,
        count(*) AS claim_count,
        count(*) AS visits,
        -- The filter makes Spark total the other measures per group before the shuffle, not per member.
        count(DISTINCT member_id) FILTER (WHERE member_id IS NOT NULL) AS unique_members,
        max(member_months) AS member_months,
        sum(paid_amount) AS total_paid,
        sum(allowed_amount) AS total_allowed
    FROM claims_clean
    GROUP BY ALL
)
SELECT
    *,
    claim_count / unique_members AS claims_per_member,
    try_divide(1000 * visits, member_months) AS visits_per_1000_members,
    total_paid / visits AS cost_per_visit,
    total_paid / unique_members AS cost_per_member,
    try_divide(total_paid, member_months) AS pmpm
FROM usage
ORDER BY service_month, pmpm DESC, service_category
