-- Cost, denials and per-member rates by month of service. Enrolment is repeated on each claim, never summed.
WITH months AS (
    SELECT
        service_month,
        count(*) AS total_claims,
        count_if(denial_flag = 1) AS denied_claims,
        -- The filter makes Spark total the other measures per group before the shuffle, not per member.
        count(DISTINCT member_id) FILTER (WHERE member_id IS NOT NULL) AS unique_members,
        sum(billed_amount) AS total_billed,
        sum(allowed_amount) AS total_allowed,
        sum(paid_amount) AS total_paid,
        sum(member_responsibility) AS member_responsibility,
        max(member_months) AS member_months
    FROM claims_clean
    GROUP BY ALL
)
SELECT
    *,
    denied_claims / total_claims AS denial_rate,
    total_paid / total_claims AS paid_per_claim,
    try_divide(total_paid, member_months) AS pmpm,
    try_divide(1000 * total_claims, member_months) AS claims_per_1000_members
FROM months
ORDER BY service_month
