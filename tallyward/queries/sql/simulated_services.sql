-- The four standard scenarios, simulated claim by claim and summed per provider and service category.
WITH best_paid AS (
    SELECT provider_id FROM claims_benchmarked GROUP BY 1 ORDER BY round(fsum(paid_amount), 6) DESC, provider_id LIMIT 5
),
claims AS (
    SELECT *, (provider_id IN (SELECT * FROM best_paid))::INT AS affected, medicare_benchmark_amount AS benchmark
    FROM claims_benchmarked
),
repriced AS (
    SELECT
        *,
        unnest(['rate_change', 'utilization_change', 'provider_contract_change', 'benchmark_alignment'])
            AS scenario_type,
        unnest([
            'Reimbursement rate change +5%', 'Utilization change +10%',
            'Provider contract change -5%', 'Benchmark alignment 100%'
        ]) AS scenario_name,
        unnest([
            paid_amount * 1.05, paid_amount * 1.10, if(affected = 1, paid_amount * 0.95, paid_amount),
            coalesce(benchmark * paid_amount / nullif(allowed_amount, 0), 0)
        ]) AS new_paid,
        unnest([
            if(denial_flag = 0, allowed_amount * 1.05, allowed_amount), allowed_amount * 1.10,
            if(denial_flag = 0 AND affected = 1, allowed_amount * 0.95, allowed_amount),
            if(denial_flag = 0, benchmark, allowed_amount)
        ]) AS new_allowed
    FROM claims
)
SELECT
    provider_id, provider_name, service_category, count(*) AS total_claims, max(member_months) AS member_months,
    fsum(paid_amount) AS baseline_paid_amount, fsum(new_paid) AS simulated_paid_amount,
    fsum(allowed_amount - benchmark) AS baseline_benchmark_variance,
    fsum(new_allowed - benchmark) AS simulated_benchmark_variance,
    fsum(new_paid - paid_amount) AS dollar_impact,
    dollar_impact / nullif(baseline_paid_amount, 0) AS percent_impact,
    dollar_impact / nullif(max(member_months), 0) AS pmpm_impact,
    fsum(new_allowed - allowed_amount) AS benchmark_variance_impact,
    dense_rank() OVER (PARTITION BY scenario_type ORDER BY round(abs(dollar_impact), 6) DESC) AS risk_rank,
    scenario_name, scenario_type, max(affected) AS affected_provider_flag
FROM repriced
GROUP BY provider_id, provider_name, service_category, scenario_name, scenario_type
