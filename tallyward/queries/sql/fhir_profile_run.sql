WITH items AS (
    SELECT [
        c FOR c IN json_extract(item, '$.service.coding[*]') || json_extract(item, '$.productOrService.coding[*]')
        IF (c ->> 'code') != ''
    ] AS codings
    FROM (SELECT unnest(json_extract(resource, '$.item[*]')) AS item FROM raw_claims)
    WHERE item != 'null'
),
days AS (
    SELECT try_cast(text[1:10] AS DATE) AS day
    FROM (
        SELECT unnest(
            json_extract_string(resource, ['$.billablePeriod.start', '$.billablePeriod.end'])
            || json_extract_string(resource, '$.item[*].servicedDate')
            || json_extract_string(resource, '$.item[*].servicedPeriod.start')
            || json_extract_string(resource, '$.item[*].servicedPeriod.end')
        ) AS text
        FROM raw_claims
    )
    WHERE regexp_matches(text, '^\d{4}-\d\d-\d\d') AND text NOT LIKE '0000%'
),
claims AS (
    SELECT
        list_count(json_extract_string(resource, '$.diagnosis[*].diagnosisCodeableConcept.coding[*]')) AS diagnoses,
        list_count(json_extract_string(resource, '$.item[*].adjudication[*]')) > 0 AS adjudicated,
        len([
            mention FOR mention IN json_extract_string(resource,
                ['$.provider.reference', '$.provider.identifier.value'])
            || json_extract_string(resource, '$.careTeam[*].provider.reference')
            || json_extract_string(resource, '$.careTeam[*].provider.identifier.value')
            || json_extract_string(resource, '$.item[*].careTeamSequence')
            || json_extract_string(resource, '$.item[*].careTeamLinkId')
            IF mention != ''
        ]) > 0 AS has_provider
    FROM raw_claims
)
SELECT
    count(*) FILTER (resource_type = 'Patient') AS patient_resource_count,
    count(*) FILTER (resource_type = 'Coverage') AS coverage_resource_count,
    count(*) FILTER (resource_type = 'ExplanationOfBenefit') AS eob_resource_count,
    (SELECT count(*) FROM items) AS claim_line_count,
    (SELECT coalesce(sum(diagnoses), 0)::BIGINT FROM claims) AS diagnosis_count,
    (SELECT count(DISTINCT coding ->> 'code') FROM (SELECT unnest(codings) AS coding FROM items))
        AS unique_service_code_count,
    (SELECT min(day) FROM days) AS service_date_min,
    (SELECT max(day) FROM days) AS service_date_max,
    (SELECT coalesce(avg(adjudicated::INT), 0) FROM claims) AS percentage_eobs_with_financial_data,
    (SELECT coalesce(avg(sign(len([c FOR c IN codings IF regexp_matches(c ->> 'system', '(?i)hcpcs|cpt')]))), 0)
        FROM items)
        AS percentage_items_with_hcpcs,
    (SELECT coalesce(avg(has_provider::INT), 0) FROM claims) AS percentage_eobs_with_provider_reference,
    (SELECT count(*) FROM profile_financial_codes WHERE mapping_status = 'unsupported'
        AND adjudication_code != '<missing>')
        AS unknown_adjudication_code_count
FROM unpacked_resources
