SELECT
    provider_id, provider_name, payer, service_category,
    count(*) AS total_claims, sum(denial_flag)::BIGINT AS denied_claims, avg(denial_flag) AS denial_rate,
    fsum(billed_amount * denial_flag) AS denied_billed_amount,
    fsum(allowed_amount * denial_flag) AS denied_allowed_amount,
    favg(paid_amount) AS paid_per_claim
FROM claims_clean
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 10
