SELECT
    service_category, payer, region,
    count(*) AS total_claims, sum(denial_flag)::BIGINT AS denied_claims, count(DISTINCT member_id) AS unique_members,
    fsum(billed_amount) AS total_billed, fsum(allowed_amount) AS total_allowed, fsum(paid_amount) AS total_paid,
    fsum(member_responsibility) AS member_responsibility,
    avg(denial_flag) AS denial_rate, total_paid / nullif(total_billed, 0) AS paid_to_billed_rate
FROM claims_clean
GROUP BY 1, 2, 3
