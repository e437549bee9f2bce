SELECT
    adjudication_code, description,
    string_agg(DISTINCT eob_type, '|' ORDER BY eob_type) AS claim_types_observed,
    count(*) AS occurrence_count, count(*) FILTER (has_amount) AS amount_populated_count,
    avg(has_amount::INT) AS amount_coverage,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(
        [c ->> 'code' FOR c IN codings IF (c ->> 'system') LIKE '%/C4BBAdjudication']
    )))), '|'), '') AS carin_codes_observed,
    profile_meaning AS proposed_analytical_meaning,
    CASE WHEN description IS NULL THEN 'unsupported' WHEN profile_meaning IS NULL THEN 'candidate' ELSE 'confirmed' END
        AS mapping_status
FROM raw_adjudications LEFT JOIN adjudication_codes USING (adjudication_code)
GROUP BY adjudication_code, description, profile_meaning
