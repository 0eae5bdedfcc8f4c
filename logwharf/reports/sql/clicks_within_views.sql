WITH clicks AS (
    SELECT DISTINCT customerid, cs_sessionid, eventid, clientcreationdate
    FROM screen_events
    WHERE eventdisplayname = 'buttonClick'
),
shown AS (SELECT * FROM screen_events WHERE eventdisplayname = 'viewStop' AND atr_viewid IS NOT NULL)
SELECT clicks.*, first(atr_viewid ORDER BY atr_entertime DESC, atr_viewid) AS view_id,
    max(atr_entertime) AS view_entered
FROM clicks
LEFT JOIN shown
    ON shown.customerid = clicks.customerid AND shown.cs_sessionid = clicks.cs_sessionid
    AND clicks.clientcreationdate BETWEEN atr_entertime AND atr_exittime
GROUP BY ALL
