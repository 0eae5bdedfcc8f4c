WITH $app_lines
SELECT
    customerid,
    cs_sessionid AS session_id,
    count(DISTINCT eventid) AS n_events,
    count(DISTINCT atr_viewid) AS n_screens,
    min(created_instant) AS first_event,
    max(created_instant) AS last_event,
    count(*) FILTER (eventdisplayname = 'clientSessionStop') > 0 AS is_closed
FROM lines
WHERE customerid IS NOT NULL AND cs_sessionid IS NOT NULL
GROUP BY ALL
