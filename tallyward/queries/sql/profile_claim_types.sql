SELECT eob_type, count(*) AS resource_count FROM raw_claims GROUP BY 1
