WITH landed AS (
    SELECT landed_file, nullif(regexp_extract(timestamp_str, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '') AS time_text
    FROM landing_rows
)
SELECT
    coalesce(time_text[1:10], 'unknown') AS "date",
    coalesce(time_text[12:13], 'unknown') AS "hour",
    count(*) AS n_rows,
    count(DISTINCT landed_file) AS files_before,
    count(*) // 6500000 + 1 AS files_after
FROM landed
GROUP BY ALL
