WITH $activity,
routes AS (
    SELECT customerid, cs_sessionid, list(view_id ORDER BY entered_at, view_id) AS route FROM visits GROUP BY ALL
)
SELECT
    customerid,
    cs_sessionid,
    min(clientcreationdate) AS first_event,
    max(clientcreationdate) AS last_event,
    count(*) AS n_events,
    count(*) FILTER (eventdisplayname = 'buttonClick') AS n_clicks,
    coalesce(len(route), 0) AS n_visits,
    route[1] AS entry_view,
    route[-1] AS exit_view,
    bool_or(eventdisplayname = 'pushNotificationTapped') AS has_push
FROM screen_events
LEFT JOIN routes USING (customerid, cs_sessionid)
WHERE cs_sessionid IS NOT NULL
GROUP BY ALL
