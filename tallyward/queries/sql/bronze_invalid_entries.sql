SELECT source_file, entry_position, resource_type, resource_id, validation_error
FROM unpacked_resources
WHERE validation_error IS NOT NULL
