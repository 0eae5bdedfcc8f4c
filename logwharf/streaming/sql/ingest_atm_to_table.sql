WITH $atm_deliveries
SELECT
    partition_no,
    offset_no,
    strftime(coalesce(stated_time, TIMESTAMP '2025-03-22 03:00:00'), '%Y-%m-%d %H:%M:%S') AS timestamp_str,
    coalesce(strftime(stamped_instant, '%Y-%m-%d %H:%M:%S'), '') AS at_timestamp_str,
    coalesce(inner_text, '') AS parsed_message,
    coalesce(envelope ->> '$.level', '') AS "level",
    coalesce(envelope ->> '$.agentBuild', '') AS agentbuild,
    coalesce(envelope ->> '$.message', '') AS message,
    coalesce(envelope ->> '$.host', '') AS host,
    coalesce(envelope ->> '$.tags', '') AS tags
FROM deliveries
WHERE is_accepted
