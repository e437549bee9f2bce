WITH typed AS (
    SELECT procedure_code, try_cast(regexp_extract(
        COLUMNS('^benchmark_amount$|^year$'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DOUBLE)
    FROM fee_schedule
),
valid AS (
    SELECT * FROM typed
    WHERE procedure_code IS NOT NULL AND benchmark_amount >= 0 AND isfinite(benchmark_amount) AND year % 1 = 0
)
SELECT procedure_code, year::INT AS benchmark_year, max(benchmark_amount) AS benchmark_amount
FROM valid
WHERE year = (SELECT max(year) FROM valid)
GROUP BY ALL
