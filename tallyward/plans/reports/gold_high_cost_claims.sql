-- Each claim's cost on the first-choice basis of its type, without the fallbacks of the Gold table.
WITH claims AS (
    SELECT
        source_file,
        entry_position,
        eob_id,
        patient_id,
        claim_type_code,
        CASE claim_type_code
            WHEN 'CARRIER' THEN 'provider_paid_amount'
            WHEN 'OUTPATIENT' THEN 'covered_paid_amount'
            WHEN 'PDE' THEN 'part_d_total_drug_cost'
            ELSE 'unsupported'
        END AS cost_basis_name
    FROM gold_high_cost_claims
),
amounts AS (
    SELECT source_file, entry_position, analytical_category AS cost_basis_name, round(sum(amount), 4) AS amount
    FROM silver_claim_line_financial
    WHERE analytical_category IN ('provider_paid_amount', 'covered_paid_amount', 'part_d_total_drug_cost')
    GROUP BY ALL
)
SELECT claims.*, if(cost_basis_name = 'unsupported', NULL, coalesce(amount, 0)) AS cost_basis_amount
FROM claims LEFT JOIN amounts USING (source_file, entry_position, cost_basis_name)
ORDER BY cost_basis_amount DESC, source_file, entry_position
