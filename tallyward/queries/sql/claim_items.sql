-- The non-null items of the curated claims.
SELECT *, (item ->> 'sequence')::INT AS line_number
FROM (
    SELECT
        source_file, entry_position, eob_id, patient_id, claim_type_code,
        unnest(json_extract(resource, '$.item[*]')) AS item,
        generate_subscripts(json_extract(resource, '$.item[*]'), 1)::INT - 1 AS item_index
    FROM claim_documents
)
WHERE item != 'null'
