WITH weighted AS (
    SELECT
        CASE grouping(procedure_code, provider_state)
            WHEN 1 THEN 'procedure_code' WHEN 2 THEN 'provider_state' ELSE 'service_category'
        END AS benchmark_level,
        procedure_code, provider_state,
        fsum(number_of_services) AS services,
        fsum(coalesce(avg_submitted_charge, 0) * number_of_services) / services AS charge,
        fsum(coalesce(avg_medicare_allowed, 0) * number_of_services) / services AS allowed,
        fsum(coalesce(avg_medicare_payment, 0) * number_of_services) / services AS payment
    FROM provider_service_load
    GROUP BY GROUPING SETS (procedure_code, provider_state, ())
    HAVING count(*) > 0
),
descriptions AS (
    SELECT procedure_code, service_description
    FROM provider_service_load
    WHERE service_description IS NOT NULL
    GROUP BY procedure_code, service_description
    QUALIFY row_number() OVER (PARTITION BY procedure_code ORDER BY count(*) DESC, service_description) = 1
)
SELECT
    benchmark_level, procedure_code, provider_state,
    CASE WHEN benchmark_level = 'service_category' THEN 'CMS Provider Services' END AS service_category,
    service_description, services AS number_of_services,
    charge AS avg_submitted_charge, allowed AS avg_medicare_allowed, payment AS avg_medicare_payment,
    payment / nullif(charge, 0) AS medicare_payment_to_charge_ratio,
    allowed / nullif(charge, 0) AS allowed_to_charge_ratio
FROM weighted LEFT JOIN descriptions USING (procedure_code)
