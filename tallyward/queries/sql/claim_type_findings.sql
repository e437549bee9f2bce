WITH rates AS (
    SELECT
        claim_type_code AS kind,
        coalesce(nullif(avg(pmpm_drug_cost), 0), nullif(avg(pmpm_provider_paid), 0), avg(pmpm_covered_paid), 0)
            AS mean_pmpm
    FROM gold_pmpm GROUP BY 1
),
flagged AS (SELECT claim_type_code AS kind, count(*) FILTER (high_cost_flag) AS claims FROM gold_high_cost_claims
    GROUP BY 1),
complete AS (
    SELECT
        claim_type_code AS kind,
        max(percentage) FILTER (metric_name = 'claim lines with service codes') AS service_code_completeness,
        max(percentage) FILTER (metric_name = 'claim lines with any financial data') AS financial_completeness
    FROM gold_quality_summary GROUP BY 1
)
SELECT
    claim_type_code, claim_count, claim_line_count, flagged.claims AS high_cost_claim_count, mean_pmpm,
    service_code_completeness, financial_completeness
FROM gold_claim_type_summary
JOIN rates ON rates.kind IS NOT DISTINCT FROM claim_type_code
JOIN flagged ON flagged.kind IS NOT DISTINCT FROM claim_type_code
JOIN complete ON complete.kind IS NOT DISTINCT FROM claim_type_code
