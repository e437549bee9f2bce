WITH treating AS (
    SELECT source_file, entry_position, min(provider_identifier) AS treating
    FROM silver_claim_provider
    WHERE provider_role_code IN ('performing', 'prescribing')
    GROUP BY ALL
),
first_days AS (SELECT source_file, entry_position, min(service_date) AS first_day FROM silver_claim_line GROUP BY ALL),
decisions AS (
    SELECT
        eob_id, outcome AS decision,
        coalesce(
            try_cast(regexp_extract(regexp_replace(payment_date, '^0000', ''), '^\d{4}-\d\d-\d\d$') AS DATE),
            make_timestamp(epoch_us(decided_at))::DATE
        ) AS paid_date
    FROM eob_decisions
    WHERE outcome IN ('approved', 'denied')
    QUALIFY row_number() OVER (PARTITION BY eob_id ORDER BY decided_at DESC, decision_id DESC) = 1
),
tested AS (
    SELECT
        *,
        coalesce(treating, provider_reference) AS provider_id,
        coalesce(service_start, first_day) AS service_date,
        CASE
            WHEN eob_id IS NULL OR eob_id = '' THEN 'missing_claim_id'
            WHEN patient_id IS NULL OR patient_id = '' THEN 'missing_member_id'
            WHEN provider_id IS NULL OR provider_id = '' THEN 'missing_provider_id'
            WHEN service_date IS NULL THEN 'bad_service_date'
            WHEN coalesce(claim_type_code, '') NOT IN ('CARRIER', 'OUTPATIENT', 'PDE') THEN 'unsupported_type'
        END AS defect
    FROM silver_claim_header
    JOIN curated_resources USING (source_file, entry_position)
    LEFT JOIN treating USING (source_file, entry_position)
    LEFT JOIN first_days USING (source_file, entry_position)
    LEFT JOIN decisions USING (eob_id)
)
SELECT
    source_file, entry_position, eob_id AS claim_id, patient_id AS member_id, provider_id, claim_type_code,
    service_date, paid_date,
    CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN row_number() OVER (PARTITION BY eob_id, defect ORDER BY ingested_at, source_file, entry_position) > 1
            THEN 'duplicate'
        WHEN claim_status = 'cancelled' THEN 'cancelled'
        ELSE coalesce(decision, 'undecided')
    END AS outcome
FROM tested
