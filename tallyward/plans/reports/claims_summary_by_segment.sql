-- Volume, money and denials per service category, payer and region.
SELECT
    service_category,
    payer,
    region,
    count(*) AS total_claims,
    count_if(denial_flag = 1) AS denied_claims,
    -- The filter makes Spark total the other measures per group before the shuffle, not per member.
    count(DISTINCT member_id) FILTER (WHERE member_id IS NOT NULL) AS unique_members,
    sum(billed_amount) AS total_billed,
    sum(allowed_amount) AS total_allowed,
    sum(paid_amount) AS total_paid,
    sum(member_responsibility) AS member_responsibility,
    denied_claims / total_claims AS denial_rate,
    try_divide(total_paid, total_billed) AS paid_to_billed_rate
FROM claims_clean
GROUP BY service_category, payer, region
ORDER BY total_paid DESC, service_category, payer, region
