-- FHIR claims as flat claims, with the sum of their lines' prices as benchmark where every line has one.
WITH priced AS (
    SELECT claim_id, coalesce(p.avg_medicare_allowed, f.benchmark_amount) AS price
    FROM fhir_claim_outcomes
    JOIN silver_claim_line USING (source_file, entry_position)
    LEFT JOIN provider_service_benchmarks p ON p.procedure_code = service_code
    LEFT JOIN fee_schedule_rates f ON f.procedure_code = service_code
    WHERE outcome IN ('approved', 'denied', 'undecided')
),
sums AS (SELECT claim_id, fsum(price) AS line_price FROM priced GROUP BY 1 HAVING bool_and(price IS NOT NULL))
SELECT c.* REPLACE (coalesce(line_price, allowed_amount) AS medicare_benchmark_amount)
FROM flattened_fhir_claims c LEFT JOIN sums USING (claim_id)
