WITH closes AS (
    SELECT *, count(*) OVER (PARTITION BY message_str, customerid) AS own_closes
    FROM screen_events
    WHERE eventdisplayname = 'inappMessageClose'
)
SELECT
    message_str,
    count(*) AS n_closes,
    count(DISTINCT customerid) AS n_customers,
    count(DISTINCT customerid) FILTER (own_closes > 1) AS n_repeat_customers,
    max(own_closes) AS max_per_customer,
    avg(duration) FILTER (duration > 0 AND duration <= 3600000) AS mean_open_ms
FROM closes
GROUP BY message_str
