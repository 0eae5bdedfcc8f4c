WITH $app_lines
SELECT
    app_id,
    date_trunc('minute', stated_time) AS event_minute,
    count(*) AS n_records,
    count(*) FILTER (folder_day > stated_time::DATE) AS n_late
FROM lines
WHERE stated_time IS NOT NULL
GROUP BY ALL
