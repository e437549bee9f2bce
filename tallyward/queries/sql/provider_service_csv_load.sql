WITH records AS (
    SELECT
        file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS texts
    FROM benchmark_csv_lines
),
cells AS (
    SELECT
        file_name, line_no, is_header, place,
        nullif(CASE WHEN text LIKE '"%"' THEN replace(text[2:-2], '""', '"') ELSE text END, '') AS cell
    FROM (SELECT *, unnest(texts) AS text, generate_subscripts(texts, 1) AS place FROM records)
),
places AS (
    SELECT file_name, standard_name, first(place ORDER BY preference, place) AS place
    FROM cells
    JOIN header_aliases ON header_alias = trim(regexp_replace(lower(cell), '[ _/.()$-]+', '_', 'g'), '_')
    WHERE is_header
    GROUP BY ALL
),
rejected AS (
    SELECT file_name, line_no, string_agg(standard_name, '|' ORDER BY standard_name) AS missing_columns
    FROM (
        SELECT file_name, line_no, unnest((SELECT list(DISTINCT standard_name) FROM header_aliases)) AS standard_name
        FROM records WHERE is_header
    ) ANTI JOIN places USING (file_name, standard_name)
    WHERE standard_name != 'provider_first_name'
    GROUP BY ALL
),
accepted AS (
    SELECT
        file_name, line_no,
        map(list(standard_name), list(cell)) AS texts,
        map(list(standard_name), list(try_cast(
            regexp_extract(cell, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE
        ))) AS numbers
    FROM cells JOIN places USING (file_name, place) ANTI JOIN rejected USING (file_name)
    WHERE NOT is_header
    GROUP BY ALL
)
SELECT * FROM rejected
UNION ALL BY NAME
SELECT
    file_name, line_no,
    texts['provider_npi'] AS provider_npi,
    trim(texts['provider_name'] || coalesce(', ' || texts['provider_first_name'], ''), ' ') AS provider_name,
    upper(trim(texts['provider_state'], ' ')) AS provider_state,
    trim(texts['procedure_code'], ' ') AS procedure_code,
    trim(texts['service_description'], ' ') AS service_description,
    numbers['number_of_services'] AS number_of_services,
    numbers['submitted_charge_amount'] AS avg_submitted_charge,
    numbers['medicare_allowed_amount'] AS avg_medicare_allowed,
    numbers['medicare_payment_amount'] AS avg_medicare_payment,
    avg_medicare_payment / nullif(avg_submitted_charge, 0) AS medicare_payment_to_charge_ratio,
    avg_medicare_allowed / nullif(avg_submitted_charge, 0) AS allowed_to_charge_ratio
FROM accepted
WHERE procedure_code IS NOT NULL AND number_of_services > 0
