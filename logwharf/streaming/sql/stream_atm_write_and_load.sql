WITH $atm_deliveries
SELECT
    partition_no,
    offset_no,
    strftime(coalesce(stated_time, TIMESTAMP '2025-03-22 03:00:00'), '%Y-%m-%d %H:%M:%S.%g') AS "timestamp",
    left("timestamp", 19) AS timestamp_str,
    coalesce(inner_text, '') AS parsed_message,
    broker_time < TIMESTAMP '2025-03-21 23:00:00' AS seen_early
FROM deliveries
WHERE is_accepted
