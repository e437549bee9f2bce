SELECT source_system, source_dataset, resource_type, validation_error, count(*) AS resource_count
FROM unpacked_resources
GROUP BY ALL
