WITH $app_lines,
cells AS (
    SELECT created_wall::DATE AS event_day, folder_day, count(*) AS n_records FROM lines WHERE is_record GROUP BY ALL
)
SELECT
    event_day,
    folder_day,
    (folder_day - event_day)::INTEGER AS days_late,
    n_records,
    sum(n_records) OVER (PARTITION BY event_day ORDER BY folder_day) / sum(n_records) OVER (PARTITION BY event_day)
        AS share_delivered
FROM cells
