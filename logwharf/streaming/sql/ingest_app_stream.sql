WITH $app_lines,
landed AS (SELECT *, coalesce(stated_time, TIMESTAMP '2025-03-17 03:00:00') AS event_time FROM lines WHERE is_accepted)
SELECT
    line_id,
    app_id,
    strftime(event_time, '%Y-%m-%d') AS "date",
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS timestamp_str,
    line AS parsed_message
FROM landed
