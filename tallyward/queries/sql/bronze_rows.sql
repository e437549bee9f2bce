-- Bronze without the raw JSON, whose layout is free, and without the run id.
SELECT
    source_file, entry_position, source_system, ingested_at, bundle_id,
    resource_type, resource_id, patient_reference, valid_resource, validation_error
FROM unpacked_resources
