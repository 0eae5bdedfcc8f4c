WITH $atm_deliveries,
in_periods AS (
    SELECT
        time_bucket(INTERVAL 5 MINUTES, transacted_instant) - to_minutes(unnest([0, 5, 10])) AS period_start,
        inner_text ->> '$.terminal.region' AS region,
        status
    FROM messages
    WHERE status IN ('approved', 'declined', 'failed') AND transacted_instant IS NOT NULL
)
SELECT period_start, region, count(*) AS n_results, count(*) FILTER (status <> 'approved') AS n_failed,
    n_failed / n_results AS failure_rate
FROM in_periods
GROUP BY period_start, region
