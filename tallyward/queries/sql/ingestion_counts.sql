-- The ingestion audit without its run id.
SELECT
    count(DISTINCT source_file) AS source_file_count,
    count(*) AS resource_count,
    count(*) FILTER (valid_resource) AS valid_resource_count,
    count(validation_error) AS invalid_resource_count,
    count(*) - count(resource_id) AS missing_id_count,
    count(*) - count(resource_type) AS missing_resource_type_count,
    count(*) FILTER (resource_type = 'Patient') AS patient_count,
    count(*) FILTER (resource_type = 'Coverage') AS coverage_count,
    count(*) FILTER (resource_type = 'ExplanationOfBenefit') AS eob_count,
    (
        SELECT count(resource_id) FROM (
            SELECT resource_id FROM unpacked_resources
            WHERE valid_resource GROUP BY resource_type, resource_id HAVING count(*) > 1
        )
    ) AS duplicate_resource_count,
    count(*) FILTER (is_kept) AS resources_inserted,
    count(*) FILTER (NOT is_kept) AS resources_skipped_as_duplicates,
    count(*) FILTER (provenance_classification = 'official_cms_synthetic') AS official_cms_resource_count,
    count(*) FILTER (provenance_classification = 'documentation_based_fixture') AS documentation_fixture_resource_count,
    min(ingested_at) AS started_at,
    max(ingested_at) AS completed_at
FROM unpacked_resources
