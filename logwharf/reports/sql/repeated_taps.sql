WITH taps AS (
    SELECT DISTINCT customerid, cs_sessionid, atr_componentid, clientcreationdate AS tapped_at
    FROM screen_events
    WHERE eventdisplayname = 'buttonClick'
),
paused AS (
    SELECT *,
        tapped_at > lag(tapped_at) OVER (PARTITION BY customerid, cs_sessionid, atr_componentid ORDER BY tapped_at)
            + INTERVAL 1 SECOND AS after_pause
    FROM taps
    WHERE COLUMNS(*) IS NOT NULL
),
bursts AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY customerid, cs_sessionid, atr_componentid ORDER BY tapped_at)
            AS burst
    FROM paused
)
SELECT customerid, cs_sessionid, atr_componentid, min(tapped_at) AS started_at, max(tapped_at) AS ended_at,
    count(*) AS n_taps
FROM bursts
GROUP BY customerid, cs_sessionid, atr_componentid, burst
HAVING n_taps >= 3
