WITH $app_lines,
landed AS (
    SELECT *, coalesce(stated_time, TIMESTAMP '2025-03-11 03:00:00') AS event_time
    FROM lines
    WHERE is_accepted AND app_id = 'RETAIL01' AND folder_day = DATE '2025-03-10'
)
SELECT
    strftime(event_time, '%Y-%m-%d') AS "date",
    strftime(event_time, '%H') AS "hour",
    strftime(event_time, '%M') AS "minute",
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS timestamp_str,
    coalesce(strftime(stamped_instant, '%Y-%m-%d %H:%M:%S'), '') AS at_timestamp_str,
    coalesce(customerid, '') AS customerid,
    coalesce(eventid, '') AS eventid,
    line AS parsed_message
FROM landed
