WITH sides(check_name, left_value, right_value) AS (VALUES
    ('bronze_patients',
        (SELECT count(*) FROM bronze_deduplicated WHERE resource_type = 'Patient'),
        (SELECT count(*) FROM silver_patient)),
    ('bronze_eobs',
        (SELECT count(*) FROM bronze_deduplicated WHERE resource_type = 'ExplanationOfBenefit'),
        (SELECT count(*) FROM silver_claim_header)),
    ('claim_counts', (SELECT count(*) FROM silver_claim_header),
        (SELECT sum(claim_count) FROM gold_claim_type_summary)),
    ('header_lines', (SELECT sum(line_item_count) FROM silver_claim_header), (SELECT count(*) FROM silver_claim_line)),
    ('line_counts', (SELECT count(*) FROM silver_claim_line),
        (SELECT sum(claim_line_count) FROM gold_claim_type_summary)),
    ('service_counts', (SELECT count(*) FROM silver_claim_line), (SELECT sum(service_count) FROM gold_service_cost)),
    ('financial_records',
        (SELECT count(*) FROM silver_claim_line_financial), (SELECT sum(record_count) FROM gold_financial_components)),
    ('provider_groups',
        (SELECT count(*) FROM (SELECT DISTINCT COLUMNS('^provider_'), claim_type_code FROM provider_links)),
        (SELECT count(*) FROM gold_provider_reimbursement)),
    ('member_month_uniqueness',
        (SELECT count(*) FROM covered_months), (SELECT count(*) FROM (SELECT DISTINCT * FROM covered_months))),
    ('patient_concentration',
        (SELECT fsum(total_cost_basis) FROM gold_spending_concentration),
        (SELECT fsum(cost_basis_amount) FROM gold_high_cost_claims))
)
SELECT *, round(abs(left_value - right_value), 6) < 0.01 AS reconciles, bool_and(reconciles) OVER () AS all_reconcile
FROM (SELECT check_name, coalesce(COLUMNS('_value$'), 0)::DOUBLE FROM sides)
