WITH attributed AS (SELECT DISTINCT source_file, entry_position, true AS has_provider FROM silver_claim_provider),
tests(resource_type, claim_type_code, metric_name, passes) AS (
    SELECT
        'ExplanationOfBenefit', claim_type_code,
        unnest([
            'EOBs with patient reference', 'EOBs with diagnoses', 'valid service period rate',
            'EOBs with provider attribution'
        ]),
        unnest([patient_id IS NOT NULL, diagnosis_count > 0, service_start <= service_end, has_provider])
    FROM silver_claim_header LEFT JOIN attributed USING (source_file, entry_position)
    UNION ALL
    SELECT
        'ExplanationOfBenefit.item', claim_type_code,
        'claim lines with ' || unnest([
            'any financial data', 'service codes', 'submitted amount',
            'allowed amount', 'provider paid amount', 'covered paid amount'
        ]),
        unnest([
            records > 0, service_code IS NOT NULL, submitted_amount IS NOT NULL,
            allowed_amount IS NOT NULL, provider_paid_amount IS NOT NULL, covered_paid_amount IS NOT NULL
        ])
    FROM priced_lines
    UNION ALL
    SELECT
        'ExplanationOfBenefit.item.adjudication', claim_type_code,
        'unsupported financial code rate', mapping_status = 'unsupported'
    FROM silver_claim_line_financial
),
counts AS (
    SELECT resource_type, claim_type_code, metric_name, count(*) FILTER (passes) AS numerator, count(*) AS denominator
    FROM tests
    GROUP BY ALL
    UNION ALL
    SELECT 'FHIR resources', 'ALL', 'duplicate resource rate', sum(failure_count)::BIGINT, sum(record_count)::BIGINT
    FROM silver_check_results
    WHERE check_name LIKE 'duplicate%'
)
SELECT *, coalesce(numerator / nullif(denominator, 0), 0) AS percentage FROM counts
