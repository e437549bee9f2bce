SELECT
    service_month, provider_id, provider_name, count(*) AS total_claims,
    fsum(billed_amount) AS total_billed, fsum(allowed_amount) AS total_allowed, fsum(paid_amount) AS total_paid,
    total_paid / nullif(total_billed, 0) AS paid_to_billed_rate,
    total_allowed / nullif(total_billed, 0) AS allowed_to_billed_rate
FROM claims_clean
WHERE provider_name IS NOT NULL
GROUP BY 1, 2, 3
