WITH people AS (
    SELECT patient_id, gender, state, birth_date
    FROM silver_patient JOIN curated_resources USING (source_file, entry_position)
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at, source_file, entry_position) = 1
),
months AS (
    SELECT DISTINCT
        patient_id, coverage_month, gender, state,
        if(birth_date <= coverage_month, year(age(coverage_month, birth_date)) // 10 * 10, NULL)::INT AS age_band
    FROM covered_months LEFT JOIN people USING (patient_id)
    WHERE patient_id IS NOT NULL
),
costs AS (
    SELECT c.patient_id, c.claim_type_code, cost_basis_amount, date_trunc('month', service_start) AS coverage_month
    FROM gold_high_cost_claims c JOIN silver_claim_header USING (source_file, entry_position)
)
SELECT
    age_band, gender, state,
    count(DISTINCT (patient_id, coverage_month)) AS member_months, count(DISTINCT patient_id) AS patient_count,
    coalesce(fsum(cost_basis_amount) FILTER (claim_type_code = 'CARRIER'), 0) AS carrier_cost,
    coalesce(fsum(cost_basis_amount) FILTER (claim_type_code = 'OUTPATIENT'), 0) AS outpatient_cost,
    coalesce(fsum(cost_basis_amount) FILTER (claim_type_code = 'PDE'), 0) AS drug_cost,
    carrier_cost / member_months AS pmpm_carrier, outpatient_cost / member_months AS pmpm_outpatient,
    drug_cost / member_months AS pmpm_drug
FROM months LEFT JOIN costs USING (patient_id, coverage_month)
GROUP BY age_band, gender, state
