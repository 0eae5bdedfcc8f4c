WITH $activity,
paused AS (
    SELECT *,
        clientcreationdate > lag(clientcreationdate) OVER (PARTITION BY customerid ORDER BY clientcreationdate)
            + INTERVAL 30 MINUTES AS after_pause
    FROM timed
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (after_pause) OVER (PARTITION BY customerid ORDER BY clientcreationdate) AS period_no
    FROM paused
)
SELECT
    customerid,
    period_no::INTEGER AS period_no,
    min(clientcreationdate) AS started_at,
    max(clientcreationdate) AS ended_at,
    count(*) AS n_events,
    count(DISTINCT cs_sessionid) AS n_app_sessions
FROM numbered
GROUP BY ALL
