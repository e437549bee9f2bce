WITH adjudications AS (
    SELECT
        * EXCLUDE (item),
        unnest(json_extract(item, '$.adjudication[*]')) AS adjudication,
        generate_subscripts(json_extract(item, '$.adjudication[*]'), 1)::INT - 1 AS adjudication_index
    FROM raw_items
),
coded AS (
    SELECT *, [c FOR c IN json_extract(adjudication, '$.category.coding[*]') IF c != 'null'] AS codings
    FROM adjudications
    WHERE adjudication != 'null'
)
SELECT
    * EXCLUDE (adjudication, codings, coding),
    (adjudication ->> '$.amount.value')::DOUBLE AS amount, adjudication ->> '$.amount.currency' AS currency,
    coding ->> 'system' AS code_system, coding ->> 'code' AS code,
    coding ->> 'display' AS code_display, coding ->> 'version' AS code_version
FROM (SELECT *, unnest(list_resize(codings, greatest(len(codings), 1))) AS coding FROM coded)
