SELECT
    claim_type_code, count(*) AS claim_count,
    count(*) FILTER (NOT EXISTS (FROM silver_patient p WHERE p.patient_id = h.patient_id)) AS unknown_patient_count,
    count(*) FILTER (NOT EXISTS (FROM silver_coverage WHERE coverage_id = string_split(coverage_reference, '/')[-1]))
        AS unknown_coverage_count,
    count(service_start) FILTER (NOT EXISTS (
        FROM silver_coverage c
        WHERE c.patient_id = h.patient_id AND service_start BETWEEN coverage_start
            AND coalesce(coverage_end, service_start)
    )) AS uncovered_claim_count
FROM silver_claim_header h
GROUP BY 1
