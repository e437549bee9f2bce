SELECT * FROM gold_pmpm ORDER BY service_month NULLS LAST, claim_type_code NULLS LAST LIMIT 12
