-- Figures per provider, name and region, benchmarked on the row's own claims.
WITH providers AS (
    SELECT
        provider_id,
        provider_name,
        region,
        count(*) AS total_claims,
        count_if(denial_flag = 1) AS denied_claims,
        -- The filter makes Spark total the other measures per group before the shuffle, not per member.
        count(DISTINCT member_id) FILTER (WHERE member_id IS NOT NULL) AS unique_members,
        sum(billed_amount) AS total_billed,
        sum(allowed_amount) AS total_allowed,
        sum(paid_amount) AS total_paid,
        sum(member_responsibility) AS member_responsibility,
        max(member_months) AS member_months,
        sum(medicare_benchmark_amount) AS benchmark
    FROM claims_clean
    GROUP BY ALL
)
SELECT
    * EXCEPT (benchmark),
    total_paid / total_claims AS average_cost_per_claim,
    try_divide(total_paid, total_billed) AS reimbursement_rate,
    try_divide(total_allowed, total_billed) AS allowed_rate,
    denied_claims / total_claims AS denial_rate,
    try_divide(total_paid, member_months) AS pmpm_contribution,
    total_allowed - benchmark AS benchmark_variance_amount,
    benchmark AS medicare_benchmark_total,
    try_divide(total_allowed - benchmark, benchmark) AS benchmark_variance_pct
FROM providers
ORDER BY total_paid DESC, provider_id
