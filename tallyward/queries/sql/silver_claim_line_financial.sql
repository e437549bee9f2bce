WITH adjudications AS (
    SELECT
        * EXCLUDE (item),
        unnest(json_extract(item, '$.adjudication[*]')) AS adjudication,
        generate_subscripts(json_extract(item, '$.adjudication[*]'), 1)::INT - 1 AS adjudication_index,
        (SELECT list(adjudication_code) FROM adjudication_codes WHERE analytical_category IS NOT NULL) AS mapped
    FROM claim_items
),
coded AS (
    SELECT
        *,
        json_extract(adjudication, '$.category.coding[*]') AS codings,
        coalesce(
            [
                c FOR c IN codings
                IF regexp_matches(c ->> 'system', '(/fhir/CodeSystem/Adjudication|/resources/codesystem/adjudication)$')
            ][1] ->> 'code',
            [c FOR c IN codings IF list_contains(mapped, c ->> 'code')][1] ->> 'code',
            codings[1] ->> 'code'
        ) AS code
    FROM adjudications
    WHERE adjudication != 'null'
)
SELECT
    source_file, entry_position, item_index, adjudication_index, eob_id, line_number, claim_type_code,
    code AS adjudication_code,
    [c FOR c IN codings IF (c ->> 'code') = code][1] ->> 'display' AS adjudication_display,
    [c FOR c IN codings IF (c ->> 'code') = code][1] ->> 'system' AS code_system,
    (adjudication ->> '$.amount.value')::DOUBLE AS amount,
    adjudication ->> '$.amount.currency' AS currency,
    CASE WHEN known.adjudication_code IS NULL THEN 'unsupported' ELSE known.mapping_status END AS mapping_status,
    coalesce(known.analytical_category, 'unknown') AS analytical_category
FROM coded
LEFT JOIN adjudication_codes known ON known.adjudication_code = code AND known.analytical_category IS NOT NULL
