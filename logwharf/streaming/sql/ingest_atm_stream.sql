WITH $atm_deliveries,
landed AS (
    SELECT *, coalesce(stated_time, TIMESTAMP '2025-03-22 03:00:00') AS event_time FROM deliveries WHERE is_accepted
)
SELECT
    partition_no,
    offset_no,
    strftime(event_time, '%Y-%m-%d') AS "date",
    strftime(event_time, '%H') AS "hour",
    strftime(event_time, '%M') AS "minute",
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS timestamp_str,
    coalesce(envelope ->> '$.level', '') AS "level",
    coalesce(inner_text, '') AS parsed_message
FROM landed
