WITH stacked AS (
    SELECT
        unnest(['month', 'provider', 'procedure', 'diagnosis', 'region', 'payer', 'service_category']) AS dimension,
        unnest([service_month::TEXT, provider_id, procedure_code, diagnosis_code, region, payer, service_category])
            AS dimension_value,
        *
    FROM claims_clean
)
SELECT
    dimension, dimension_value, CASE WHEN dimension = 'provider' THEN provider_name END AS provider_name,
    count(*) AS total_claims, sum(denial_flag)::BIGINT AS denied_claims, count(DISTINCT member_id) AS unique_members,
    fsum(billed_amount) AS total_billed, fsum(allowed_amount) AS total_allowed, fsum(paid_amount) AS total_paid,
    fsum(member_responsibility) AS member_responsibility,
    avg(denial_flag) AS denial_rate, total_paid / nullif(total_billed, 0) AS paid_to_billed_rate
FROM stacked
GROUP BY 1, 2, 3
