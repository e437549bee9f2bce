-- Each patient's spending and the running share of the total.
SELECT
    patient_id,
    total_cost_basis,
    claim_count,
    claim_line_count,
    unique_provider_count,
    unique_service_count,
    active_months,
    cost_per_active_month,
    population_percentile,
    top_1_pct_flag,
    top_5_pct_flag,
    top_10_pct_flag,
    top_20_pct_flag,
    cumulative_spend_share
FROM gold_spending_concentration
ORDER BY total_cost_basis DESC, patient_id
