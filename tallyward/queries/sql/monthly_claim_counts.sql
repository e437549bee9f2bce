SELECT service_month, sum(claim_count)::BIGINT AS claim_count FROM gold_monthly_reimbursement GROUP BY 1
