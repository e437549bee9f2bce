-- Provider risk from the percent ranks of five measures.
-- percent_rank() would sort all providers in one task. Instead each distinct value is counted, ranked
-- within a narrow band of values, and moved up by the size of the bands below.
-- The sums are decimals, so that a value is the same on both sides of the join that looks up its rank.
WITH totals AS (
    SELECT
        provider_id,
        provider_name,
        region,
        count(*) AS claims,
        sum(denial_flag) AS denied,
        max(member_months) AS member_months,
        double(try_sum(try_cast(paid_amount AS DECIMAL(38, 12)))) AS paid,
        double(try_sum(try_cast(allowed_amount AS DECIMAL(38, 12)))) AS allowed,
        double(try_sum(try_cast(medicare_benchmark_amount AS DECIMAL(38, 12)))) AS benchmark_total
    FROM claims_clean
    GROUP BY ALL
),
providers AS (
    SELECT
        provider_id,
        provider_name,
        region,
        round(paid / claims, 9) AS cost,
        denied / claims AS denial,
        round(try_divide(paid, member_months), 12) AS pmpm,
        round(abs(try_divide(allowed, benchmark_total) - 1), 11) AS benchmark,
        paid
    FROM totals
),
-- No measure is negative, so -0.5 puts the nulls first.
measures AS (
    SELECT provider_id, provider_name, region, measure, coalesce(reading, -0.5D) AS value
    FROM providers UNPIVOT INCLUDE NULLS (reading FOR measure IN (cost, denial, pmpm, benchmark, paid))
),
tallies AS (
    SELECT measure, value, floor(1000 * log1p(value)) AS band, count(*) AS ties
    FROM measures
    GROUP BY measure, value
),
bands AS (
    SELECT
        measure,
        band,
        sum(sum(ties)) OVER (PARTITION BY measure ORDER BY band) - sum(ties) AS below_band,
        greatest(sum(sum(ties)) OVER (PARTITION BY measure) - 1, 1) AS others
    FROM tallies
    GROUP BY measure, band
),
standings AS (
    SELECT
        measure,
        value,
        (below_band + sum(ties) OVER (PARTITION BY measure, band ORDER BY value) - ties) / others AS share_below
    FROM tallies JOIN bands USING (measure, band)
),
ranks AS (
    SELECT
        provider_id,
        provider_name,
        region,
        max(share_below) FILTER (WHERE measure = 'cost') AS cost_rank,
        max(share_below) FILTER (WHERE measure = 'denial') AS denial_rank,
        max(share_below) FILTER (WHERE measure = 'pmpm') AS pmpm_rank,
        max(share_below) FILTER (WHERE measure = 'benchmark') AS benchmark_rank,
        max(share_below) FILTER (WHERE measure = 'paid') AS paid_rank
    FROM measures JOIN standings USING (measure, value)
    GROUP BY ALL
),
scored AS (
    SELECT *, round(25 * (cost_rank + denial_rank) + 20 * (pmpm_rank + benchmark_rank) + 10 * paid_rank, 10) AS score
    FROM ranks
)
SELECT
    * EXCEPT (score),
    round(score, 2) AS provider_risk_score,
    CASE
        WHEN score >= 70 THEN 'Critical'
        WHEN score >= 45 THEN 'High'
        WHEN score >= 25 THEN 'Moderate'
        ELSE 'Low'
    END AS provider_risk_tier
FROM scored
ORDER BY provider_risk_score DESC, provider_id
