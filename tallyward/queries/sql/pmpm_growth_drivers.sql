WITH months AS (
    SELECT
        service_month, member_months AS members,
        lag(service_month) OVER calendar AS prior_month, lag(member_months) OVER calendar AS prior_members
    FROM monthly_trends
    WINDOW calendar AS (ORDER BY service_month)
    QUALIFY members != 0 AND prior_members != 0
),
cells AS (
    SELECT service_month AS month, provider_id, count(*) AS claims, fsum(paid_amount) AS paid
    FROM claims_clean
    GROUP BY ALL
),
later AS (SELECT month AS service_month, provider_id, claims, paid FROM cells),
earlier AS (SELECT service_month, provider_id, claims, paid FROM cells JOIN months ON month = prior_month)
SELECT
    service_month, provider_id, prior_month,
    coalesce(later.claims, 0) AS total_claims, coalesce(earlier.claims, 0) AS prior_claims,
    coalesce(later.paid, 0) / members AS pmpm, coalesce(earlier.paid, 0) / prior_members AS prior_pmpm,
    pmpm - prior_pmpm AS pmpm_change,
    coalesce((later.claims / members - earlier.claims / prior_members) * earlier.paid / earlier.claims, pmpm_change)
        AS utilization_effect,
    coalesce((later.paid / later.claims - earlier.paid / earlier.claims) * later.claims / members, 0) AS price_effect
FROM later FULL JOIN earlier USING (service_month, provider_id) JOIN months USING (service_month)
