WITH $atm_deliveries,
runs AS (
    SELECT *, count(*) FILTER (is_record) OVER (PARTITION BY partition_no ORDER BY offset_no) AS usable_before
    FROM messages
)
SELECT partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset, count(*) AS n_messages,
    min(broker_time) AS started_at
FROM runs
WHERE NOT is_record
GROUP BY partition_no, usable_before
HAVING n_messages >= 5
