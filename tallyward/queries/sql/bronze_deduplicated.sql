SELECT
    source_file, entry_position, source_system, source_dataset, provenance_classification, beneficiary_alias,
    resource_type, resource_id, valid_resource, validation_error
FROM unpacked_resources
WHERE is_kept
