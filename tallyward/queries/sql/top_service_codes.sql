SELECT
    row_number() OVER (
        ORDER BY service_count DESC, claim_type_code NULLS FIRST, service_code_system NULLS FIRST,
            service_code NULLS FIRST, service_display NULLS FIRST
    )::INT AS position,
    claim_type_code, service_code_system, service_code, service_display, service_count
FROM gold_service_cost
QUALIFY position <= 10
