WITH figures(section, name, value) AS (
    SELECT 'counts', 'beneficiary_count', count(DISTINCT [patient_id]) FROM silver_patient
    UNION ALL
    SELECT
        'counts',
        MAP {
            'patient': 'patient_resource_count', 'coverage': 'coverage_resource_count',
            'claim_header': 'eob_resource_count', 'claim_line': 'claim_line_count',
            'claim_diagnosis': 'diagnosis_count',
            'claim_provider': 'provider_count', 'claim_line_financial': 'financial_record_count'
        }[table_name],
        record_count
    FROM silver_row_counts
    UNION ALL SELECT 'provenance', coalesce(provenance_classification, 'unclassified'), count(*)
    FROM bronze_deduplicated GROUP BY 2
    UNION ALL SELECT 'claim_types', coalesce(claim_type_code, 'missing'), count(*) FROM silver_claim_header GROUP BY 2
    UNION ALL SELECT 'service_code_systems', coalesce(service_code_system, 'missing'), count(*)
    FROM silver_claim_line GROUP BY 2
    UNION ALL SELECT 'provider_sources', provider_source, count(*) FROM silver_claim_provider GROUP BY 2
    UNION ALL SELECT 'provider_roles', coalesce(provider_role_code, 'unlabeled'), count(*)
    FROM silver_claim_provider GROUP BY 2
    UNION ALL SELECT 'mapping_status', mapping_status, count(*) FROM silver_claim_line_financial GROUP BY 2
)
SELECT
    *,
    (SELECT min(service_start) FROM silver_claim_header) AS service_date_min,
    (SELECT max(service_end) FROM silver_claim_header) AS service_date_max
FROM figures
