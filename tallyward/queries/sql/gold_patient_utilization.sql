WITH seen AS (SELECT patient_id AS patient, count(DISTINCT provider) AS providers FROM provider_links GROUP BY 1)
SELECT
    patient_id, count(DISTINCT eob_id) AS claim_count, count(*) AS claim_line_count,
    count(DISTINCT claim_type_code) AS claim_type_count, count(DISTINCT service_code) AS unique_service_count,
    count(DISTINCT date_trunc('month', service_date)) AS service_month_count, max(providers) AS unique_provider_count,
    min(service_date) AS service_date_min, max(service_date) AS service_date_max,
    coalesce(fsum(COLUMNS('^((submitted|allowed|.*_paid)_amount)$')), 0) AS 'total_\1'
FROM silver_claim_line LEFT JOIN seen ON patient IS NOT DISTINCT FROM patient_id
GROUP BY 1
