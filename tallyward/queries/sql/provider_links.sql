-- The provider rows with one id each, their claim's type, and whether they are the claim's only one.
SELECT
    p.*, claim_type_code, coalesce(p.provider_identifier, p.provider_reference) AS provider,
    count(*) OVER (PARTITION BY source_file, entry_position) = 1 AS is_sole
FROM silver_claim_provider p JOIN silver_claim_header USING (source_file, entry_position)
