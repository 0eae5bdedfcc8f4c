WITH files AS (
    SELECT app_id, folder_day, file_name, list(line ORDER BY line) AS content FROM app_log_lines GROUP BY ALL
)
SELECT
    app_id,
    folder_day,
    file_name,
    first(folder_day) OVER copies AS original_day,
    first(file_name) OVER copies AS original_name,
    len(content) AS n_lines
FROM files
WINDOW copies AS (PARTITION BY app_id, content ORDER BY folder_day, file_name)
QUALIFY row_number() OVER copies > 1
