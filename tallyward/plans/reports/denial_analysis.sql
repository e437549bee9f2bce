-- Denials and the money at stake, in groups of at least ten claims.
SELECT
    provider_id,
    provider_name,
    payer,
    service_category,
    count(*) AS total_claims,
    count_if(denial_flag = 1) AS denied_claims,
    avg(denial_flag) AS denial_rate,
    sum(billed_amount * denial_flag) AS denied_billed_amount,
    sum(allowed_amount * denial_flag) AS denied_allowed_amount,
    avg(paid_amount) AS paid_per_claim
FROM claims_clean
GROUP BY ALL
HAVING total_claims >= 10
ORDER BY denial_rate DESC, denied_billed_amount DESC, provider_id
