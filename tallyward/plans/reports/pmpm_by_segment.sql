-- Paid amount per member per month by payer, region and service category.
WITH segments AS (
    SELECT
        service_month,
        payer,
        region,
        service_category,
        count(*) AS total_claims,
        -- The filter makes Spark total the other measures per group before the shuffle, not per member.
        count(DISTINCT member_id) FILTER (WHERE member_id IS NOT NULL) AS unique_members,
        max(member_months) AS member_months,
        sum(paid_amount) AS total_paid
    FROM claims_clean
    GROUP BY ALL
)
SELECT
    *,
    try_divide(total_paid, member_months) AS pmpm,
    try_divide(1000 * total_claims, member_months) AS visits_per_1000_members
FROM segments
ORDER BY service_month, total_paid DESC
