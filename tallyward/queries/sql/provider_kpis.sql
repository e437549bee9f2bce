WITH own AS (
    SELECT
        provider_id, provider_name, region,
        count(*) AS total_claims, sum(denial_flag)::BIGINT AS denied_claims,
        count(DISTINCT member_id) AS unique_members,
        fsum(billed_amount) AS total_billed, fsum(allowed_amount) AS total_allowed,
        round(fsum(paid_amount), 6) AS total_paid,
        fsum(member_responsibility) AS member_responsibility, max(member_months) AS member_months,
        total_paid / total_claims AS average_cost_per_claim,
        total_paid / nullif(total_billed, 0) AS reimbursement_rate,
        total_allowed / nullif(total_billed, 0) AS allowed_rate,
        denied_claims / total_claims AS denial_rate,
        total_paid / nullif(max(member_months), 0) AS pmpm_contribution
    FROM claims_benchmarked
    WHERE provider_name IS NOT NULL AND region IS NOT NULL
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT
        provider_id, provider_name,
        fsum(benchmark_variance_amount) AS benchmark_variance_amount,
        fsum(medicare_benchmark_total) AS medicare_benchmark_total
    FROM reimbursement_benchmarking
    GROUP BY 1, 2
)
SELECT *, benchmark_variance_amount / nullif(medicare_benchmark_total, 0) AS benchmark_variance_pct
FROM own LEFT JOIN compared USING (provider_id, provider_name)
