-- Each file with its JSON object, or null if it is not exactly one.
SELECT *, CASE WHEN json_type(try_cast(file_text AS JSON)) = 'OBJECT' THEN try_cast(file_text AS JSON) END AS document
FROM fhir_files
