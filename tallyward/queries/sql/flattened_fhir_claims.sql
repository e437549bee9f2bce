-- FHIR claims as flat claims.
WITH lines AS (
    SELECT
        *,
        coalesce(CASE claim_type_code
            WHEN 'OUTPATIENT' THEN covered_paid_amount
            WHEN 'PDE' THEN part_d_plan_paid
            ELSE coalesce(provider_paid_amount, covered_paid_amount)
        END, 0) AS paid,
        coalesce(beneficiary_paid_amount, part_d_patient_paid, list_sum([0, deductible_amount, coinsurance_amount]))
            AS share,
        coalesce(allowed_amount, drug_cost, paid + share) AS allowed,
        coalesce(submitted_amount, allowed) AS billed
    FROM priced_lines
),
sums AS (
    SELECT
        source_file, entry_position,
        arg_min(service_code, item_index) AS procedure_code,
        fsum(COLUMNS('^(paid|share|allowed|billed)$'))
    FROM lines
    GROUP BY 1, 2
),
diagnoses AS (
    SELECT source_file, entry_position, arg_min(diagnosis_code, diagnosis_index) AS diagnosis_code
    FROM silver_claim_diagnosis
    GROUP BY 1, 2
),
regions AS (
    SELECT patient_id, first(state ORDER BY ingested_at, source_file, entry_position) AS region
    FROM silver_patient JOIN curated_resources USING (source_file, entry_position)
    GROUP BY 1
),
payers AS (
    SELECT coverage_id, first(payor_reference ORDER BY ingested_at, source_file, entry_position) AS payer
    FROM silver_coverage JOIN curated_resources USING (source_file, entry_position)
    GROUP BY 1
),
enrolment AS (SELECT coverage_month, count(DISTINCT patient_id) AS members FROM covered_months GROUP BY 1),
claims AS (
    SELECT o.*, coverage_reference, (outcome = 'denied')::INT AS denial_flag
    FROM fhir_claim_outcomes o JOIN silver_claim_header USING (source_file, entry_position)
    WHERE outcome IN ('approved', 'denied', 'undecided')
)
SELECT
    claim_id, NULL::BIGINT AS row_id, member_id, provider_id, provider_id AS provider_name,
    service_date, paid_date, diagnosis_code, procedure_code,
    claim_type_code AS service_category,
    greatest(billed, 0) AS billed_amount,
    least(greatest(allowed, 0), billed_amount) AS allowed_amount,
    least(greatest(paid, 0), allowed_amount) * (1 - denial_flag) AS paid_amount,
    greatest(share, 0) AS member_responsibility, denial_flag, region, payer,
    coalesce(members, 0)::DOUBLE AS member_months, allowed_amount AS medicare_benchmark_amount,
    date_trunc('month', service_date)::DATE AS service_month, date_trunc('month', paid_date)::DATE AS paid_month,
    1 AS claim_count, 1 - denial_flag AS is_paid_claim
FROM claims
LEFT JOIN sums USING (source_file, entry_position)
LEFT JOIN diagnoses USING (source_file, entry_position)
LEFT JOIN regions ON patient_id = member_id
LEFT JOIN payers ON coverage_id = string_split(coverage_reference, '/')[-1]
LEFT JOIN enrolment ON coverage_month = date_trunc('month', service_date)
