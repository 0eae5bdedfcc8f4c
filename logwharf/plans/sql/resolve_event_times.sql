WITH $app_lines
SELECT
    line_id,
    CASE WHEN coalesce(stamped, created) IS NULL THEN 'missing'
        WHEN stated_time IS NULL THEN 'unreadable'
        WHEN stamped IS NOT NULL THEN 'at_timestamp'
        ELSE 'client'
    END AS time_source,
    coalesce(stated_time, TIMESTAMP '2025-03-17 03:00:00') AS event_time,
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS timestamp_str,
    coalesce(strftime(stamped_instant, '%Y-%m-%d %H:%M:%S'), '') AS at_timestamp_str
FROM lines
WHERE is_record
