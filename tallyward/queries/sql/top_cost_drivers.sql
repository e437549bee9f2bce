SELECT * FROM cost_drivers
ORDER BY total_paid DESC, service_category, provider_id, provider_name, payer
LIMIT 10
