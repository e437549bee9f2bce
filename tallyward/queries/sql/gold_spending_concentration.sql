WITH spending AS (
    SELECT patient_id, sum(cost_basis_amount::DECIMAL(24, 8)) AS total, count(DISTINCT eob_id) AS claim_count
    FROM gold_high_cost_claims
    WHERE cost_basis_amount IS NOT NULL
    GROUP BY 1
),
placed AS (
    SELECT
        *, row_number() OVER costliest AS place, sum(total) OVER costliest AS running,
        count(*) OVER () AS n, sum(total) OVER () AS grand_total, cume_dist() OVER (ORDER BY total) AS percentile,
        (SELECT count(DISTINCT coverage_month) FROM covered_months m WHERE m.patient_id = spending.patient_id) AS months
    FROM spending
    WINDOW costliest AS (ORDER BY total DESC, patient_id NULLS FIRST)
)
SELECT
    p.patient_id, total::DOUBLE AS total_cost_basis, p.claim_count, claim_line_count,
    coalesce(unique_provider_count, 0) AS unique_provider_count, unique_service_count,
    months AS active_months, total / nullif(months, 0) AS cost_per_active_month, percentile AS population_percentile,
    n >= 100 AND place <= ceil(n / 100) AS top_1_pct_flag,
    place <= ceil(5 * n / 100) AS top_5_pct_flag,
    place <= ceil(10 * n / 100) AS top_10_pct_flag,
    place <= ceil(20 * n / 100) AS top_20_pct_flag,
    CASE WHEN grand_total > 0 THEN running / grand_total END AS cumulative_spend_share
FROM placed p LEFT JOIN gold_patient_utilization u ON u.patient_id IS NOT DISTINCT FROM p.patient_id
