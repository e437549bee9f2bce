WITH spending AS (SELECT * FROM gold_spending_concentration),
usage AS (SELECT *, cume_dist() OVER (ORDER BY claim_count) AS share FROM gold_patient_utilization),
heavy AS (SELECT count(*) AS patients FROM usage WHERE share >= 0.9),
figures AS (
    SELECT
        (SELECT avg(total_cost_basis) FROM spending) AS mean_patient_cost_basis,
        (SELECT min(total_cost_basis) FROM spending WHERE population_percentile >= 0.5) AS median_patient_cost_basis,
        (SELECT min(total_cost_basis) FROM spending WHERE population_percentile >= 0.9) AS p90_patient_cost_basis,
        (SELECT min(total_cost_basis) FROM spending WHERE population_percentile >= 0.95) AS p95_patient_cost_basis,
        (SELECT max(cumulative_spend_share) FROM spending WHERE top_10_pct_flag) AS top_10_spending_share,
        (SELECT max(cumulative_spend_share) FROM spending WHERE top_20_pct_flag) AS top_20_spending_share,
        (SELECT avg(claim_count) FROM usage) AS mean_claims_per_beneficiary,
        (SELECT min(claim_count)::DOUBLE FROM usage WHERE share >= 0.5) AS median_claims_per_beneficiary,
        (SELECT min(claim_count)::DOUBLE FROM usage WHERE share >= 0.9) AS p90_claims_per_beneficiary,
        (SELECT avg(claim_line_count) FROM usage) AS mean_claim_lines_per_beneficiary,
        (SELECT avg(unique_service_count) FROM usage) AS mean_unique_services_per_beneficiary,
        (SELECT avg(unique_provider_count) FROM usage) AS mean_unique_providers_per_beneficiary,
        (SELECT patients FROM heavy) AS high_utilization_patient_count,
        (SELECT patients FROM heavy) / (SELECT nullif(count(*), 0) FROM spending)
            AS high_utilization_patient_percentage,
        (SELECT count(DISTINCT [patient_id, coverage_month::TEXT]) FROM covered_months) AS member_month_count,
        (SELECT count(*) FROM gold_high_cost_claims WHERE high_cost_flag) AS high_cost_claim_count,
        (SELECT avg(high_cost_flag::INT) FROM gold_high_cost_claims) AS high_cost_claim_rate
)
SELECT coalesce(COLUMNS(*), 0) FROM figures
