WITH renamed(table_name, published) AS (
    VALUES
        ('bronze_deduplicated', 'fhir_resources'),
        ('silver_quality_checks', 'data_quality_results'),
        ('gold_financial_components', 'financial_component_summary'),
        ('gold_service_cost', 'service_cost_summary'),
        ('gold_pmpm', 'pmpm_summary'),
        ('gold_spending_concentration', 'patient_spending_concentration'),
        ('gold_provider_population', 'provider_population_summary'),
        ('gold_quality_summary', 'fhir_data_quality_summary')
),
provenance AS (
    SELECT
        'bronze_deduplicated' AS table_name, count(provenance_classification) AS source_type_count,
        count(*) AS acquisition_batch_count, count(resource_id) AS original_resource_id_count
    FROM bronze_deduplicated
)
SELECT
    layer, coalesce(published, replace(table_name, layer || '_', '')) AS table_name, row_count,
    source_type_count, acquisition_batch_count, original_resource_id_count
FROM fhir_population_run LEFT JOIN renamed USING (table_name) LEFT JOIN provenance USING (table_name)
WHERE layer != 'manifest'
UNION ALL
SELECT 'claims', 'claims_clean', count(*), NULL, NULL, NULL FROM claims_benchmarked
