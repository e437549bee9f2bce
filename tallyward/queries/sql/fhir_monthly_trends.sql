SELECT
    service_month,
    count(*) AS total_claims, sum(denial_flag)::BIGINT AS denied_claims, count(DISTINCT member_id) AS unique_members,
    fsum(billed_amount) AS total_billed, fsum(allowed_amount) AS total_allowed, fsum(paid_amount) AS total_paid,
    fsum(member_responsibility) AS member_responsibility, max(member_months) AS member_months,
    avg(denial_flag) AS denial_rate, favg(paid_amount) AS paid_per_claim,
    total_paid / nullif(max(member_months), 0) AS pmpm,
    1000 * total_claims / nullif(max(member_months), 0) AS claims_per_1000_members
FROM flattened_fhir_claims
GROUP BY 1
