SELECT
    service_month, claim_type_code, coalesce(members, 0) AS member_months, claim_count, COLUMNS('^total_'),
    COLUMNS('^total_(submitted|allowed|provider_paid|covered_paid|part_d_.*|drug_cost)') / nullif(members, 0)
        AS 'pmpm_\1'
FROM gold_monthly_reimbursement
LEFT JOIN (SELECT coverage_month, count(DISTINCT patient_id) AS members FROM covered_months GROUP BY 1)
    ON coverage_month = service_month
