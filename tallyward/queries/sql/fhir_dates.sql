-- What each date text in the valid resources means.
WITH texts AS (
    SELECT DISTINCT unnest(
        json_extract_string(resource, [
            '$.birthDate', '$.period.start', '$.period.end', '$.billablePeriod.start', '$.billablePeriod.end'
        ])
        || json_extract_string(resource, '$.item[*].servicedDate')
        || json_extract_string(resource, '$.item[*].servicedPeriod.start')
    ) AS text
    FROM unpacked_resources
    WHERE valid_resource
)
SELECT text, try_cast((text || '-01-01')[1:10] AS DATE) AS day
FROM texts
WHERE regexp_full_match(text, '(?s)\d{4}(-\d\d(-\d\d(T.*)?)?)?') AND text NOT LIKE '0000%'
