WITH rates AS (
    SELECT avg(denial_flag) AS rate
    FROM claims_clean
    WHERE provider_name IS NOT NULL AND region IS NOT NULL
    GROUP BY provider_id, provider_name, region
),
bins AS (
    SELECT bin_number, low + (bin_number - 1) * (high - low) / 14 AS bin_start,
        low + bin_number * (high - low) / 14 AS bin_end
    FROM (
        SELECT
            unnest(range(1, 15))::INT AS bin_number,
            min(rate) - 0.5 * (min(rate) = max(rate))::INT AS low,
            max(rate) + 0.5 * (min(rate) = max(rate))::INT AS high
        FROM rates
        HAVING count(*) > 0
    )
)
SELECT bins.*, count(rate) AS provider_count
FROM bins LEFT JOIN rates ON rate + 1e-13 >= bin_start AND (rate + 1e-13 < bin_end OR bin_number = 14)
GROUP BY ALL
