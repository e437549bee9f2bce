SELECT
    c.* REPLACE (
        coalesce(p.avg_medicare_allowed, f.benchmark_amount, c.medicare_benchmark_amount) AS medicare_benchmark_amount
    ),
    CASE
        WHEN p.procedure_code IS NOT NULL THEN 'CMS Medicare Physician & Other Practitioners public data'
        WHEN f.procedure_code IS NOT NULL THEN 'local_cms_file'
        ELSE 'simulated'
    END AS benchmark_source,
    p.avg_submitted_charge AS cms_avg_submitted_charge,
    p.avg_medicare_allowed AS cms_avg_medicare_allowed,
    p.avg_medicare_payment AS cms_avg_medicare_payment,
    c.allowed_amount - p.avg_medicare_allowed AS cms_allowed_variance,
    c.paid_amount - p.avg_medicare_payment AS cms_payment_variance,
    replace(benchmark_source, 'local_cms_file', 'simulated') AS cms_benchmark_source
FROM claims_clean c
LEFT JOIN provider_service_benchmarks p ON p.procedure_code = c.procedure_code
LEFT JOIN fee_schedule_rates f ON f.procedure_code = c.procedure_code
