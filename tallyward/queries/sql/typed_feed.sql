-- Every row of the claim feed with its dates and numbers read.
SELECT
    row_id, received_at, claim_id, member_id, provider_id, provider_name,
    diagnosis_code, procedure_code, service_category, region, payer,
    coalesce(denial_flag > 0, false)::INT AS denial_flag,
    try_cast(regexp_extract(regexp_replace(COLUMNS('_date$'), '^0000', ''), '^\d{4}-\d\d-\d\d$') AS DATE),
    greatest(0, nullif(try_cast(regexp_extract(
        COLUMNS('_amount$|^member_responsibility$|^member_months$'),
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DOUBLE), 'inf'::DOUBLE))
FROM claim_extract
