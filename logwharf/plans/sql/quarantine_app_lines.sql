WITH $app_lines
SELECT
    line_id,
    CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
        WHEN doc IS NULL THEN 'malformed'
        WHEN NOT is_record THEN 'not_object'
        ELSE 'bad_time'
    END AS reason,
    'appId=' || app_id || strftime(folder_day, '/year=%Y/month=%m/day=%d/') || file_name AS source_file,
    line AS raw,
    TIMESTAMP '2025-03-17 03:00:00' AS ingest_ts
FROM lines
WHERE NOT is_accepted
