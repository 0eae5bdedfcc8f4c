WITH $atm_deliveries,
heard AS (SELECT DISTINCT envelope ->> '$.host.name' AS host_name, broker_time AS silent_from FROM deliveries)
SELECT host_name, silent_from, lead(silent_from) OVER (PARTITION BY host_name ORDER BY silent_from) AS silent_until
FROM heard
WHERE host_name IS NOT NULL
QUALIFY coalesce(silent_until, TIMESTAMP '2025-03-22 02:00:00') > silent_from + INTERVAL 30 MINUTES
