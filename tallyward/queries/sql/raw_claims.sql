-- Every valid claim, repeats included, with the type that profiling gives it.
SELECT
    source_file, entry_position, resource,
    coalesce(
        [
            code FOR code IN json_extract_string(resource, '$.type.coding[*].code')
            IF code IN ('CARRIER', 'DME', 'HHA', 'HOSPICE', 'INPATIENT', 'OUTPATIENT', 'SNF', 'PDE')
        ][1],
        [code FOR code IN json_extract_string(resource, '$.type.coding[*].code') IF code != ''][1],
        '<unknown>'
    ) AS eob_type
FROM unpacked_resources
WHERE resource_type = 'ExplanationOfBenefit'
