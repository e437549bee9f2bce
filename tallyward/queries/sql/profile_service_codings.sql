SELECT
    * EXCLUDE (item, coding),
    coding ->> 'system' AS code_system, coding ->> 'code' AS code,
    coding ->> 'display' AS code_display, coding ->> 'version' AS code_version
FROM (
    SELECT *, 'service' AS field, unnest(json_extract(item, '$.service.coding[*]')) AS coding FROM raw_items
    UNION ALL
    SELECT *, 'productOrService', unnest(json_extract(item, '$.productOrService.coding[*]')) FROM raw_items
)
WHERE coding != 'null'
