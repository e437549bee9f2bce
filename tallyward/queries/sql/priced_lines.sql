-- The claim lines with their drug amounts and their number of financial records.
WITH per_category AS (
    SELECT
        source_file, entry_position, item_index, analytical_category,
        count(*) AS records, sum(amount::DECIMAL(24, 8))::DOUBLE AS amount
    FROM silver_claim_line_financial
    GROUP BY ALL
),
money AS (
    SELECT
        source_file, entry_position, item_index,
        sum(records) AS records, map(list(analytical_category), list(amount)) AS amounts
    FROM per_category
    GROUP BY ALL
),
items AS (
    SELECT
        *,
        CASE WHEN json_type(item, '$.service.coding') = 'ARRAY'
            THEN json_extract(item, '$.service.coding[*]') ELSE json_extract(item, '$.productOrService.coding[*]')
        END AS codings,
        coalesce(
            [c FOR c IN codings IF (c ->> 'system') LIKE '%hcpcs%'][1],
            [c FOR c IN codings IF (c ->> 'system') LIKE '%cpt%'][1],
            codings[1]
        ) AS coding
    FROM claim_items
)
SELECT
    source_file, entry_position, item_index, eob_id, line_number, patient_id, claim_type_code,
    coalesce(exact.day, period.day) AS service_date,
    coding ->> 'code' AS service_code, coding ->> 'display' AS service_display,
    coding ->> 'system' AS service_code_system,
    (item ->> '$.quantity.value')::DOUBLE AS quantity,
    amounts['submitted_amount'] AS submitted_amount,
    amounts['allowed_amount'] AS allowed_amount,
    amounts['provider_paid_amount'] AS provider_paid_amount,
    amounts['covered_paid_amount'] AS covered_paid_amount,
    amounts['beneficiary_paid_amount'] AS beneficiary_paid_amount,
    amounts['deductible_amount'] AS deductible_amount,
    amounts['coinsurance_amount'] AS coinsurance_amount,
    amounts['noncovered_amount'] AS noncovered_amount,
    amounts['part_d_plan_paid_amount'] AS part_d_plan_paid,
    amounts['part_d_patient_paid_amount'] AS part_d_patient_paid,
    amounts['part_d_total_drug_cost'] AS drug_cost,
    coalesce(records, 0) AS records
FROM items
LEFT JOIN money USING (source_file, entry_position, item_index)
LEFT JOIN fhir_dates exact ON exact.text = (item ->> 'servicedDate')
LEFT JOIN fhir_dates period ON period.text = (item ->> '$.servicedPeriod.start')
