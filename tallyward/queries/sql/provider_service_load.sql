WITH typed AS (
    SELECT COLUMNS('^rndrng|^hcpcs'), try_cast(regexp_extract(
        COLUMNS('^tot_|^avg_'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DOUBLE)
    FROM provider_services
)
SELECT
    rndrng_npi AS provider_npi,
    trim(rndrng_prvdr_last_org_name || coalesce(', ' || nullif(rndrng_prvdr_first_name, ''), ''), ' ') AS provider_name,
    upper(trim(rndrng_prvdr_state_abrvtn, ' ')) AS provider_state,
    trim(hcpcs_cd, ' ') AS procedure_code,
    trim(hcpcs_desc, ' ') AS service_description,
    tot_srvcs AS number_of_services,
    avg_sbmtd_chrg AS avg_submitted_charge,
    avg_mdcr_alowd_amt AS avg_medicare_allowed,
    avg_mdcr_pymt_amt AS avg_medicare_payment,
    avg_mdcr_pymt_amt / nullif(avg_sbmtd_chrg, 0) AS medicare_payment_to_charge_ratio,
    avg_mdcr_alowd_amt / nullif(avg_sbmtd_chrg, 0) AS allowed_to_charge_ratio
FROM typed
WHERE hcpcs_cd IS NOT NULL AND tot_srvcs > 0
