-- The items of the raw claims.
SELECT *, (item ->> 'sequence')::INT AS line_number
FROM (
    SELECT
        source_file, entry_position, resource ->> 'id' AS eob_id, eob_type,
        unnest(json_extract(resource, '$.item[*]')) AS item,
        generate_subscripts(json_extract(resource, '$.item[*]'), 1)::INT - 1 AS item_index
    FROM raw_claims
)
