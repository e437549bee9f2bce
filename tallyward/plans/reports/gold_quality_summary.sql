-- The share of each claim type's claims that name a patient.
SELECT
    'ExplanationOfBenefit' AS resource_type,
    claim_type_code,
    'EOBs with patient reference' AS metric_name,
    count(patient_id) AS numerator,
    count(*) AS denominator,
    numerator / denominator AS percentage
FROM silver_claim_header
GROUP BY claim_type_code
ORDER BY claim_type_code NULLS LAST
