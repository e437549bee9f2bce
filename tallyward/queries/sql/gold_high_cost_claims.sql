WITH sums AS (
    SELECT source_file, entry_position, map(list(analytical_category), list(amount)) AS amounts
    FROM (
        SELECT source_file, entry_position, analytical_category, coalesce(sum(amount::DECIMAL(24, 8)), 0) AS amount
        FROM silver_claim_line_financial
        GROUP BY ALL
    )
    GROUP BY ALL
),
costs AS (
    SELECT
        source_file, entry_position, eob_id, patient_id, claim_type_code,
        CASE claim_type_code
            WHEN 'CARRIER' THEN if(amounts['provider_paid_amount'] > 0, 'provider_paid_amount', 'allowed_amount')
            WHEN 'OUTPATIENT' THEN if(amounts['covered_paid_amount'] > 0, 'covered_paid_amount', 'allowed_amount')
            WHEN 'PDE'
                THEN if(amounts['part_d_total_drug_cost'] IS NULL, 'part_d_plan_paid_amount', 'part_d_total_drug_cost')
            ELSE 'unsupported'
        END AS cost_basis_name,
        CASE WHEN cost_basis_name != 'unsupported' THEN coalesce(amounts[cost_basis_name], 0)::DOUBLE END
            AS cost_basis_amount
    FROM silver_claim_header
    SEMI JOIN silver_claim_line USING (source_file, entry_position)
    LEFT JOIN sums USING (source_file, entry_position)
)
SELECT
    *,
    cume_dist() OVER (PARTITION BY claim_type_code ORDER BY cost_basis_amount) AS claim_type_percentile,
    cume_dist() OVER (PARTITION BY cost_basis_name ORDER BY cost_basis_amount) AS overall_percentile_if_comparable,
    claim_type_percentile >= 0.95 AS high_cost_flag
FROM costs
