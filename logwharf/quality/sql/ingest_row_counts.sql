WITH $app_lines
SELECT
    CASE grouping(app_id, folder_day, file_name)
        WHEN 0 THEN 'file' WHEN 1 THEN 'folder' WHEN 3 THEN 'app' ELSE 'all'
    END AS "level",
    app_id,
    folder_day,
    file_name,
    count(DISTINCT (app_id, folder_day, file_name)) AS n_files,
    count(*) AS n_lines,
    count(*) FILTER (is_accepted) AS n_accepted,
    count(*) FILTER (NOT is_accepted) AS n_rejected
FROM lines
GROUP BY ROLLUP (app_id, folder_day, file_name)
