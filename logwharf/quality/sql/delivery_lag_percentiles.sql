WITH $app_lines,
releases AS (
    SELECT platform, app_version, list(lag ORDER BY lag) AS lags, count(*) AS n_records,
        count(*) FILTER (lag < 0) AS n_negative
    FROM (SELECT platform, app_version, received_ms - epoch_ms(created_instant) AS lag FROM lines)
    WHERE lag IS NOT NULL
    GROUP BY ALL
)
SELECT platform, app_version, n_records, n_negative,
    lags[(n_records * 50 + 99) // 100] AS p50_ms,
    lags[(n_records * 95 + 99) // 100] AS p95_ms,
    lags[(n_records * 99 + 99) // 100] AS p99_ms
FROM releases
